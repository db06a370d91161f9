"""The wide table whose columns come from the answers; all answers here are made up."""

from __future__ import annotations

import json
from datetime import datetime

import pyarrow as pa

from librarium import queries
from librarium.plans.inferred import PARSED_AT_ONCE, _fill, _find_paths, flatten_inferred
from librarium.sources.lake_table import LakeTable
from librarium.sources.schemas import HISTORY_SCHEMA
from librarium.sources.sinks import scratch_path


def answers(spark, **bodies):
    rows = [(isbn, 1, datetime(2024, 1, 1), "OK", None, body) for isbn, body in bodies.items()]
    names = ["isbn", "run_id", "fetched_at", "result", "error", "body"]
    return spark.createDataFrame([{**dict(zip(names, r))} for r in rows], HISTORY_SCHEMA)


def answer(*items) -> str:
    return json.dumps({"kind": "books", "items": items})


def test_columns_come_from_the_answers(spark):
    history = answers(
        spark,
        a=answer({"id": "x", "isbn": 7, "size": 1, "info": {"tags": ["p", "q"], "new": True, "none": None}, "mixed": "text"}),
        b=answer({"ID": "y", "size": 2.5, "mixed": {"inner": 3}, "parts": [{"n": 1, "w": ["k"]}, {}, {"n": 2}]}, {"later": 1}),
        c=answer({"size": None, "parts": [], "info": {}}),
        d=answer(5, {"id": "second"}),
        e=answer(),
        f=answer('{"id": "a text"}'),
        g='{"items": [{"id": "first", "id": "again"}]}',
    )
    table = LakeTable(spark, scratch_path(spark, "wide"))
    found = {r.path: (r.declared, r.books) for r in flatten_inferred(history, table).collect()}
    assert found == {
        "id": (True, 2), "ID": (False, 1), "isbn": (False, 1), "size": (False, 2), "info.tags": (False, 1),
        "info.new": (False, 1), "mixed": (False, 1), "mixed.inner": (False, 1), "parts.n": (False, 1), "parts.w": (False, 1),
    }
    rows = {r.isbn: r.asDict() for r in table.read().collect()}
    assert sorted(rows) == ["a", "b", "c", "g"]
    assert rows["a"]["info.tags"] == ["p", "q"] and rows["a"]["isbn_"] == 7 and rows["a"]["size"] == 1.0
    assert rows["b"]["parts.n"] == [1, None, 2] and rows["b"]["parts.w"] == [["k"], None, None]
    assert rows["b"]["mixed.inner"] == 3 and rows["b"]["mixed"] is None
    assert [rows[i][c] for i, c in (("b", "ID"), ("a", "id_"))] == ["y", "x"]
    assert all(v is None for c, v in rows["c"].items() if c != "isbn")


def test_answers_are_searched_for_their_first_items_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    made_up = answers(spark, a=answer({"id": "x"}), b=answer({"id": "y"}, {}), c=answer(None), d="{").collect()
    rows = [*made_up, made_up[0], made_up[1].asDict() | {"isbn": None}]
    history = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), HISTORY_SCHEMA)
    table = LakeTable(spark, scratch_path(spark, "wide"))
    assert [tuple(r) for r in flatten_inferred(history, table).collect()] == [("id", True, 2)]
    assert {tuple(r) for r in table.read().collect()} == {("a", "x"), ("b", "y")}
    assert read.value == len(rows)


def test_paths_are_counted_before_they_leave_a_batch():
    volumes = pa.RecordBatch.from_pydict({"volume": ['{"id": "x", "n": 1}', '{"id": "y", "n": 2.5}', '{"id": "x"}', "{}"]})
    nothing = pa.RecordBatch.from_pydict({"volume": ["{}"]})
    found = [tuple(r.values()) for batch in _find_paths(iter([volumes, nothing])) for r in batch.to_pylist()]
    assert sorted(found) == [("id", 0, "string", 3), ("n", 0, "bigint", 1), ("n", 0, "double", 1)]


def test_large_batches_are_filled_in_parts():
    n = 2 * PARSED_AT_ONCE + 1
    batch = pa.RecordBatch.from_pydict({"isbn": [str(i) for i in range(n)], "volume": [f'{{"n": {i}}}' for i in range(n)]})
    schema = pa.schema([("isbn", pa.string()), ("c0", pa.int64())])
    parts = list(_fill([("n", 0, "bigint")], schema)(iter([batch])))
    assert [p.num_rows for p in parts] == [PARSED_AT_ONCE, PARSED_AT_ONCE, 1]
    assert [tuple(r.values()) for p in parts for r in p.to_pylist()] == [(str(i), i) for i in range(n)]


def test_no_answers_give_an_empty_table(spark):
    table = LakeTable(spark, scratch_path(spark, "wide"))
    assert flatten_inferred(answers(spark, a="{}"), table).count() == 0
    assert table.read().columns == ["isbn"] and table.read().count() == 0


def test_undeclared_publication_date_is_found(spark, tables):
    for root in (tables["sf0.001"], tables["odd"]):
        found = {r.path: r for r in queries.flatten_inferred(spark, root).collect()}
        assert found["volumeInfo.publishedDate"].books > 0 and not found["volumeInfo.publishedDate"].declared
        assert found["volumeInfo.title"].declared
