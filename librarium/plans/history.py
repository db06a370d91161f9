"""The append-only lookup history and what it says about each ISBN.

Every lookup appends one row (isbn, run_id, fetched_at, result, error, body).
The *stored answer* of an ISBN is, among its rows with result 'OK' and a body
that is a JSON object, the one with the greatest run_id, then fetched_at, then
body text.  Exact repeated rows (retried writes) never change a result: the
maximum ignores them and every count is over distinct rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from ..functions.jsontext import has_top_level, is_json_object, only_text
from ..operators.joins import spread_key
from ..operators.latest import latest_per_key

HISTORY_COLUMNS = ["isbn", "run_id", "fetched_at", "result", "error", "body"]
ANSWER_ORDER = ["run_id", "fetched_at", "body"]


def is_answer(body: Column | None = None) -> Column:
    """Rows that can be a stored answer: result 'OK' with a JSON-object body."""
    body = F.col("body") if body is None else body
    return (F.col("result") == "OK") & is_json_object(body)


def has_kind(body: Column | None = None) -> Column:
    """The body is a JSON object with a non-null top-level 'kind'."""
    body = F.col("body") if body is None else body
    return is_json_object(body) & has_top_level(body, "kind")


def stored_answers(history: DataFrame) -> DataFrame:
    """One row per non-null isbn with a stored answer: isbn, run_id, fetched_at, body."""
    answers = history.where(F.col("isbn").isNotNull() & is_answer())
    return latest_per_key(answers.select("isbn", *ANSWER_ORDER), ["isbn"], ANSWER_ORDER)


def settled_isbns(history: DataFrame) -> DataFrame:
    """ISBNs whose stored answer has a non-null top-level 'kind'."""
    return stored_answers(history).where(has_top_level(F.col("body"), "kind")).select("isbn")


def distinct_history(history: DataFrame) -> DataFrame:
    """The history without exact repeated rows (all six columns, nulls equal)."""
    return history.select(*HISTORY_COLUMNS).dropDuplicates()


def pending_isbns(books: DataFrame, history: DataFrame | None) -> DataFrame:
    """Bronze book rows whose ISBN still needs a lookup (column isbn).

    Pending: null isbn, no stored answer, or a stored answer without 'kind'.
    Null ISBNs never match; they join on a spread-out filler key so that many
    of them cannot crowd one shuffle partition.  ``history`` None means no
    history at all (a cold start).
    """
    isbns = books.select("isbn")
    if history is None:
        return isbns
    usable = F.col("isbn").isNotNull()
    keyed = isbns.select("isbn", usable.alias("_usable"), spread_key(F.col("isbn"), usable).alias("_jk"))
    settled = settled_isbns(history).select(F.col("isbn").alias("_settled"))
    return keyed.join(settled, (F.col("_jk") == F.col("_settled")) & F.col("_usable"), "left_anti").select("isbn")


def lookup_requests(books: DataFrame, history: DataFrame | None) -> DataFrame:
    """Distinct non-null pending ISBNs: the keys one enrichment run requests.

    Books are reduced to distinct ISBNs before the anti-join, so a key shared
    by many editions is requested (and shuffled) once.
    """
    isbns = books.where(F.col("isbn").isNotNull()).select("isbn").distinct()
    if history is None:
        return isbns
    return isbns.join(settled_isbns(history), "isbn", "left_anti")


_ANSWER_SHAPE = "kind variant, totalItems long, items array<string>"


def _answer_counts(body: Column) -> list[Column]:
    parsed = F.from_json(body, _ANSWER_SHAPE)
    items = parsed.getField("items")
    return [
        only_text(parsed.getField("kind")).alias("kind"),
        parsed.getField("totalItems").alias("total_items"),
        F.when(items.isNotNull(), F.size(items)).alias("n_items"),
    ]


def answer_summary(history: DataFrame) -> DataFrame:
    """Per isbn with a stored answer: kind, totalItems, number of items, and whether the
    answer settles the ISBN (it has a 'kind') or it has to be looked up again."""
    settled = has_top_level(F.col("body"), "kind").alias("settled")
    return stored_answers(history).select("isbn", *_answer_counts(F.col("body")), settled)


def history_facts(history: DataFrame) -> DataFrame:
    """One row per distinct history row, without the answer body.

    The body is replaced by its SHA-256 fingerprint (for distinctness) and the
    facts the counting queries need: whether the row is an answer, whether it
    has a 'kind', and whether it matched (kind and at least one item).  Counting
    distinct rows then shuffles a few small columns per row instead of every
    multi-kilobyte body.
    """
    items = F.from_json(F.col("body"), "items array<string>").getField("items")
    return history.select(
        "isbn",
        "run_id",
        "fetched_at",
        "result",
        "error",
        F.sha2(F.col("body"), 256).alias("body_sha256"),
        (F.col("result") == "OK").alias("ok"),
        has_kind().alias("kind"),
        (has_kind() & F.coalesce(F.size(items) > 0, F.lit(False))).alias("matched"),
    ).dropDuplicates()


def _failed(facts_row_kind: str = "kind") -> Column:
    """A lookup fails when it is an Error row or its body has no top-level 'kind'."""
    return (F.col("result") == "Error") | ~F.col(facts_row_kind)


def response_latest(history: DataFrame) -> DataFrame:
    """Per isbn with a stored answer: its run and time, kind, totalItems, number
    of items, and how many distinct rows (Error rows included) the isbn has."""
    attempts = (
        history_facts(history).where(F.col("isbn").isNotNull())
        .groupBy("isbn")
        .agg(F.count("*").alias("attempts"))
    )
    return stored_answers(history).join(attempts, "isbn").select(
        "isbn", "run_id", "fetched_at", *_answer_counts(F.col("body")), "attempts"
    )


def lookup_run_summary(history: DataFrame) -> DataFrame:
    """Per run: distinct rows and isbns, outcomes, and the span of fetch times."""
    rows = history_facts(history)
    return rows.groupBy("run_id").agg(
        F.count("*").alias("rows"),
        F.count_distinct("isbn").alias("isbns"),
        F.count(F.when(F.col("ok"), 1)).alias("ok"),
        F.count(F.when(F.col("result") == "Error", 1)).alias("errors"),
        F.count(F.when(F.col("ok") & ~F.col("kind"), 1)).alias("no_kind"),
        F.count(F.when(F.col("ok") & F.col("matched"), 1)).alias("matched"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )


def retry_queue(history: DataFrame) -> DataFrame:
    """ISBNs tried but not settled, with attempts, failures and the last try."""
    per_isbn = (
        history_facts(history).where(F.col("isbn").isNotNull())
        .groupBy("isbn")
        .agg(
            F.count("*").alias("attempts"),
            F.count(F.when(_failed(), 1)).alias("failures"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    return per_isbn.join(settled_isbns(history), "isbn", "left_anti").select(
        "isbn", "attempts", "failures", "last_fetched_at"
    )


def stale_answers(
    history: DataFrame, as_of: _dt.datetime | None = None, max_age_days: int = 30
) -> DataFrame:
    """Settled ISBNs whose stored answer was fetched more than ``max_age_days``
    before ``as_of`` (default: the latest fetch in the history)."""
    if as_of is None:
        as_of = history.agg(F.max("fetched_at")).first()[0]
    as_of_micros = F.unix_micros(F.lit(as_of).cast("timestamp"))
    age_micros = as_of_micros - F.unix_micros(F.col("fetched_at"))
    day = 86_400_000_000
    answers = stored_answers(history).where(has_top_level(F.col("body"), "kind"))
    return answers.where(age_micros > F.lit(max_age_days * day)).select(
        "isbn", "fetched_at", F.floor(age_micros / F.lit(day)).cast("int").alias("age_days")
    )


def failure_holdback(history: DataFrame, min_streak: int = 3) -> DataFrame:
    """ISBNs whose latest lookups failed ``min_streak`` or more times in a row.

    The streak is counted without a per-ISBN sort: one aggregation finds the
    latest non-failing (run_id, fetched_at), a second counts failing rows after
    it, so an ISBN with a very long history is still aggregated partially.
    """
    rows = history_facts(history).where(F.col("isbn").isNotNull()).withColumn("_fail", _failed())
    order = F.struct("run_id", "fetched_at")
    last_ok = rows.groupBy("isbn").agg(F.max(F.when(~F.col("_fail"), order)).alias("_ok"))
    streak_rows = rows.where("_fail").join(last_ok, "isbn").where(
        F.col("_ok").isNull() | (order > F.col("_ok"))
    )
    error_row = F.when(F.col("result") == "Error", F.struct("run_id", "fetched_at", "error"))
    return (
        streak_rows.groupBy("isbn")
        .agg(F.count("*").alias("streak"), F.max(error_row).alias("_e"))
        .where(F.col("streak") >= min_streak)
        .select("isbn", "streak", F.col("_e.error").alias("last_error"))
    )


def history_compaction(history: DataFrame) -> DataFrame:
    """The history with exact repeated rows removed; values unchanged."""
    return distinct_history(history)


def _leaf_types(dtype, path: str = "") -> dict[str, str]:
    """Leaf path -> type name; array levels are written as [] in the path."""
    if isinstance(dtype, StructType):
        out: dict[str, str] = {}
        for field in dtype.fields:
            out.update(_leaf_types(field.dataType, f"{path}.{field.name}" if path else field.name))
        return out
    if isinstance(dtype, ArrayType):
        return _leaf_types(dtype.elementType, f"{path}[]")
    return {path: dtype.simpleString()}


_NUMERIC = {"bigint", "double"}


def _same_type(found: str, declared: str) -> bool:
    if found == declared:
        return True
    numeric = found == "bigint" or found.startswith("decimal") or found == "double"
    return declared == "double" and numeric


def response_schema_inferred(history: DataFrame, declared: StructType) -> DataFrame:
    """Leaf paths of the JSON schema of every answer body, against the declared
    response schema.

    The schema is merged across all OK JSON-object bodies by one distributed
    aggregate (``schema_of_variant_agg``, partial per task, so only small schema
    texts are shuffled).  Rows: path, inferred_type, declared_type and status:
    declared, type_differs, undeclared (seen but not declared), missing
    (declared but never seen), or always_null.
    """
    spark = history.sparkSession
    bodies = history.where(is_answer()).select(F.try_parse_json("body").alias("v"))
    merged = bodies.agg(F.schema_of_variant_agg("v")).first()[0]
    ddl = (merged or "OBJECT<>").replace("OBJECT<", "STRUCT<")
    inferred = DataType.fromDDL(ddl) if merged else StructType()
    seen = _leaf_types(inferred)
    expected = _leaf_types(declared)
    rows = []
    for path in sorted(set(seen) | set(expected)):
        got, want = seen.get(path), expected.get(path)
        if got is None:
            status = "missing"
        elif got == "void":
            status = "always_null"
        elif want is None:
            status = "undeclared"
        elif _same_type(got, want):
            status = "declared"
        else:
            status = "type_differs"
        rows.append((path, got, want, status))
    return spark.createDataFrame(
        rows, "path string, inferred_type string, declared_type string, status string"
    )
