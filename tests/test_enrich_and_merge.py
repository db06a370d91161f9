"""Enrichment runs resume where the history leaves off; Silver merges converge."""

from __future__ import annotations

import json
import uuid
import zlib

import pytest
from pyspark.sql import functions as F

from librarium.plans.bronze import bronze_books
from librarium.plans.enrich import read_history, run_enrichment
from librarium.plans.history import lookup_requests, pending_isbns
from librarium.plans.silver import merge_new_runs, silver_books
from librarium.sources.lake_table import LakeTable
from librarium.sources.tables import RawTables


def flaky_service(failing: bool):
    """A made-up lookup service: answers are invented from the key; while
    ``failing``, a third of the keys time out."""

    def factory():
        def fetch(isbn: str) -> str:
            if failing and zlib.crc32(isbn.encode()) % 3 == 0:
                raise TimeoutError("made-up timeout")
            return json.dumps({"kind": "books#volumes", "totalItems": 1,
                               "items": [{"volumeInfo": {"title": f"T {isbn}"}}]})

        return fetch

    return factory


@pytest.fixture()
def lake(scratch_dir):
    return f"{scratch_dir}/lake-{uuid.uuid4().hex}"


def test_runs_resume_and_settle(spark, tables, lake):
    raw = RawTables(spark, tables["sf0.001"])
    books = bronze_books(raw.edition_dump)
    history_path = f"{lake}/history"
    assert read_history(spark, history_path) is None
    first = run_enrichment(books, history_path, flaky_service(True), concurrency=4, prior_history=raw.lookup_responses)
    requested = {r["isbn"] for r in lookup_requests(books, raw.lookup_responses).collect()}
    assert {r["isbn"] for r in first.collect()} == requested
    assert first.select("run_id").distinct().count() == 1
    errors = {r["isbn"] for r in first.where("result = 'Error'").collect()}
    assert errors
    history = raw.lookup_responses.unionByName(read_history(spark, history_path))
    again = {r["isbn"] for r in lookup_requests(books, history).collect()}
    assert again == errors
    second = run_enrichment(books, history_path, flaky_service(False), concurrency=4, prior_history=raw.lookup_responses)
    assert {r["isbn"] for r in second.collect()} == errors
    assert second.first()["run_id"] == first.first()["run_id"] + 1
    history = raw.lookup_responses.unionByName(read_history(spark, history_path))
    pending = pending_isbns(books, history)
    assert pending.where(F.col("isbn").isNotNull()).count() == 0


def test_cold_start_requests_everything(spark, tables):
    books = bronze_books(RawTables(spark, tables["sf0.001"]).edition_dump)
    assert pending_isbns(books, None).count() == books.count()
    want = books.where(F.col("isbn").isNotNull()).select("isbn").distinct().count()
    assert lookup_requests(books, None).count() == want


def _rows(df):
    return sorted(tuple(str(x) for x in r) for r in df.collect())


def test_merge_runs_in_order_with_late_rows(spark, tables, lake):
    history = RawTables(spark, tables["odd"]).lookup_responses
    silver_path, runs_path = f"{lake}/silver", f"{lake}/runs"
    run_ids = sorted(r[0] for r in history.select("run_id").distinct().collect())
    # Hold back the latest-fetched row of each run as a late arrival.
    late = history.groupBy("run_id").agg(F.max("fetched_at").alias("fetched_at"))
    on_time = history.join(late, ["run_id", "fetched_at"], "left_anti")
    for run in run_ids:
        merge_new_runs(on_time.where(F.col("run_id") <= run), silver_path, runs_path)
    assert merge_new_runs(on_time, silver_path, runs_path) == []
    merged_again = merge_new_runs(history, silver_path, runs_path)
    assert merged_again == run_ids
    assert _rows(LakeTable(spark, silver_path).read()) == _rows(silver_books(history))
    assert merge_new_runs(history, silver_path, runs_path) == []


def test_rating_versions_merge(spark, tables, lake):
    from librarium.plans.silver import book_rating_history, merge_rating_versions

    history = RawTables(spark, tables["odd"]).lookup_responses
    versions, runs = f"{lake}/versions", f"{lake}/vruns"
    for run in sorted(r[0] for r in history.select("run_id").distinct().collect()):
        merge_rating_versions(history.where(F.col("run_id") <= run), versions, runs)
        current = LakeTable(spark, versions).read()
        assert current.where("is_current").groupBy("isbn").count().where("count > 1").count() == 0
    assert _rows(LakeTable(spark, versions).read()) == _rows(book_rating_history(history))
    assert merge_rating_versions(history, versions, runs) == []


def test_current_records_upserted_one_dump_at_a_time(spark, tables, lake):
    from librarium.plans.catalog import current_from_state, edition_current, upsert_current
    from librarium.sources.schemas import author_fields

    raw = RawTables(spark, tables["odd"])
    for dump, schema_of, fields in (
        (raw.edition_dump, None, ["title", "isbn_10", "isbn_13"]),
        (raw.author_dump, author_fields, ["name", "personal_name"]),
    ):
        state = f"{lake}/state-{fields[0]}"
        kwargs = {} if schema_of is None else {"schema_of": schema_of}
        dates = sorted(r[0] for r in dump.select("dump_date").distinct().collect())
        for d in reversed(dates):
            upsert_current(dump.where(F.col("dump_date") == d), state, **kwargs)
        upsert_current(dump.where(F.col("dump_date") == dates[0]), state, **kwargs)
        got = current_from_state(LakeTable(spark, state).read(), fields, **kwargs)
        if schema_of is None:
            from librarium.functions.isbn import has_isbn
            from librarium.plans.bronze import book_identifiers

            got = got.where(has_isbn(F.col("isbn_10"), F.col("isbn_13"))).select(
                "key", "title", *book_identifiers(F.col("isbn_10"), F.col("isbn_13")), "revision", "dump_date"
            )
            assert _rows(got) == _rows(edition_current(dump))
        else:
            from librarium.plans.catalog import current_author_records

            assert _rows(got) == _rows(current_author_records(dump, fields))


def test_url_fetcher_through_file_urls(spark, scratch_dir):
    from pathlib import Path

    from librarium.plans.enrich import http_fetcher_factory, lookup

    folder = Path(scratch_dir.replace("file:", "")) / f"service-{uuid.uuid4().hex}"
    folder.mkdir(parents=True)
    # Answers made up for the test, served as files instead of over the network.
    (folder / "111").write_text(json.dumps({"kind": "books#volumes", "totalItems": 0}))
    (folder / "222").write_text("[1, 2]")
    requests = spark.createDataFrame([("111",), ("222",), ("333",)], "isbn string")
    rows = {r["isbn"]: r for r in lookup(requests, http_fetcher_factory(f"file://{folder}/"), 7, 2).collect()}
    assert rows["111"]["result"] == "OK" and json.loads(rows["111"]["body"])["isbn"] == "111"
    assert rows["222"]["result"] == "Error" and "not a JSON object" in rows["222"]["error"]
    assert rows["333"]["result"] == "Error" and rows["333"]["body"] is None
    assert {r["run_id"] for r in rows.values()} == {7}


def test_lookup_concurrency_is_bounded(spark):
    from librarium.plans.enrich import lookup

    def factory():
        # A made-up service that answers every key with an empty result.
        return lambda isbn: json.dumps({"kind": "books#volumes", "totalItems": 0})

    requests = spark.range(200).select(F.col("id").cast("string").alias("isbn")).repartition(17)
    rows = lookup(requests, factory, 1, 5)
    assert rows.rdd.getNumPartitions() == 5
    assert rows.count() == 200
