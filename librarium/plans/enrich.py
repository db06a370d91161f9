"""Incremental enrichment: look up pending ISBNs and append the answers.

One run:

1. reads the response history (a missing location is an empty history; any
   other read failure is an error, never a silent cold start),
2. computes the run's requests: distinct non-null ISBNs of the Bronze books
   that have no stored answer with a 'kind', and writes them down in batches,
3. per batch, spreads the ISBNs over ``concurrency`` partitions and looks them up
   with ``mapInPandas``: each task builds one fetcher and calls it per key, keeping
   failures per row (result 'Error' and the error text),
4. appends the batch's results, partitioned by run_id, before it starts the next.

A run that stops keeps the answers of all batches it finished.  The next run works
out its requests from the history, so it asks only for the rest.  Task retries make
lookups at-least-once, but only one attempt's output is committed, so each key has
one row per run.
"""

from __future__ import annotations

import datetime as _dt
import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.lake_table import LakeTable
from ..sources.schemas import HISTORY_SCHEMA
from ..sources.sinks import scratch_path
from .history import HISTORY_COLUMNS, lookup_requests

# A fetcher takes an ISBN and returns the service's answer as JSON text; it
# may raise.  A factory builds one fetcher per task (client setup, sessions).
Fetcher = Callable[[str], str]
FetcherFactory = Callable[[], Fetcher]

def http_fetcher_factory(prefix: str, timeout: float = 20.0) -> FetcherFactory:
    """Fetchers that GET ``prefix + isbn`` (the service's volume search by
    ISBN, e.g. ``https://<service>/volumes?q=isbn:``) and return the body text."""

    def factory() -> Fetcher:
        import urllib.parse
        import urllib.request

        def fetch(isbn: str) -> str:
            url = prefix + urllib.parse.quote(isbn, safe="")
            with urllib.request.urlopen(url, timeout=timeout) as response:
                return response.read().decode("utf-8")

        return fetch

    return factory


def _lookup_partition(factory: FetcherFactory, run_id: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fetch = factory()
        for batch in batches:
            out = {c: [] for c in HISTORY_COLUMNS}
            for isbn in batch["isbn"]:
                result, error, body = "OK", None, None
                try:
                    answer = json.loads(fetch(isbn))
                    if not isinstance(answer, dict):
                        raise ValueError("the answer is not a JSON object")
                    answer["isbn"] = isbn
                    body = json.dumps(answer, ensure_ascii=False)
                except Exception as exc:
                    result, error = "Error", f"{type(exc).__name__}: {exc}"
                out["isbn"].append(isbn)
                out["run_id"].append(run_id)
                out["fetched_at"].append(pd.Timestamp(_dt.datetime.now(_dt.timezone.utc)))
                out["result"].append(result)
                out["error"].append(error)
                out["body"].append(body)
            yield pd.DataFrame(out)

    return run


def lookup(requests: DataFrame, factory: FetcherFactory, run_id: int, concurrency: int) -> DataFrame:
    """History rows for one run: one lookup per requested ISBN.

    ``concurrency`` bounds the number of tasks calling the service at once.
    """
    spread = requests.select("isbn").repartition(concurrency)
    return spread.mapInPandas(_lookup_partition(factory, run_id), HISTORY_SCHEMA)


def read_history(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored history at ``path``; None when the location does not exist."""
    table = LakeTable(spark, path)
    return table.read(HISTORY_SCHEMA).select(*HISTORY_COLUMNS) if table.exists() else None


def _in_batches(requests: DataFrame, size: int) -> tuple[DataFrame, int]:
    """The requests, written down once, with the number of the batch each is in."""
    spark = requests.sparkSession
    path = scratch_path(spark, "lookup-requests")
    requests.write.parquet(f"{path}/all")
    listed = spark.read.schema(requests.schema).parquet(f"{path}/all")
    batches = -(-listed.count() // size)
    if batches:
        dealt = listed.repartitionByRange(batches, "isbn").withColumn("batch", F.spark_partition_id())
        dealt.write.partitionBy("batch").parquet(f"{path}/batches")
        listed = spark.read.schema("isbn string, batch int").parquet(f"{path}/batches")
    return listed, batches


def run_enrichment(
    books: DataFrame,
    history_path: str,
    factory: FetcherFactory,
    concurrency: int = 16,
    prior_history: DataFrame | None = None,
    batch_size: int = 20_000,
    on_saved: Callable[[int, int], None] | None = None,
) -> DataFrame:
    """Run one enrichment pass and return the rows it appended.

    ``history_path`` is the lake's history table (created on the first run);
    ``prior_history`` is any earlier history kept elsewhere (for example the
    answers gathered before this table existed).  Both decide what is pending.
    Answers are saved after every ``batch_size`` lookups, or about so many;
    ``on_saved(batches saved, batches in all)`` is called each time.
    """
    spark = books.sparkSession
    stored = read_history(spark, history_path)
    parts = [h for h in (prior_history, stored) if h is not None]
    history = None
    if parts:
        history = parts[0]
        for p in parts[1:]:
            history = history.unionByName(p)
    last = history.agg(F.max("run_id")).first()[0] if history is not None else None
    run_id = int(last or 0) + 1
    requests, batches = _in_batches(lookup_requests(books, history), batch_size)
    location = LakeTable(spark, history_path).location()
    for batch in range(batches):
        answers = lookup(requests.where(F.col("batch") == batch), factory, run_id, concurrency)
        answers.write.mode("append").partitionBy("run_id").parquet(location)
        if on_saved:
            on_saved(batch + 1, batches)
    written = read_history(spark, history_path)
    if written is None:
        written = spark.createDataFrame([], HISTORY_SCHEMA)
    return written.where(F.col("run_id") == run_id).select(*HISTORY_COLUMNS)


def run_status(rows: DataFrame) -> DataFrame:
    """Counts per result of one run's rows (the run's printed status)."""
    return rows.groupBy("result").agg(F.count("*").alias("requests"))
