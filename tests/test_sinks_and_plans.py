"""Writers, lake jobs and the shape of the physical plans."""

from __future__ import annotations

import uuid
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from librarium import queries
from librarium.plans.pipeline import Lake, rebuild
from librarium.sources.lake_table import LakeTable
from librarium.sources.sinks import write_table
from librarium.sources.tables import RawTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_write_modes(spark, scratch_dir):
    path = f"{scratch_dir}/t-{uuid.uuid4().hex}"
    write_table(spark.range(3), path)
    write_table(spark.range(5), path, mode="overwrite")
    assert spark.read.parquet(path).count() == 5
    with pytest.raises(AnalysisException):
        write_table(spark.range(1), path, mode="create")
    write_table(spark.range(2), path, mode="append")
    assert spark.read.parquet(path).count() == 7


def test_rebuild_is_rerunnable(spark, tables, scratch_dir):
    lake = Lake(f"{scratch_dir}/lake-{uuid.uuid4().hex}")
    raw = RawTables(spark, tables["sf0.001"])
    first, report = rebuild(raw, lake)
    rows = sorted(map(str, first.collect()))
    assert report.counts["silver_books"] > 0 and "pending_isbns" in report.counts
    again, _ = rebuild(raw, lake)
    assert sorted(map(str, again.collect())) == rows
    assert sorted(map(str, queries.gold_refresh(spark, tables["sf0.001"]).collect())) == rows


def test_bronze_plans_have_no_shuffle_or_python(spark, tables):
    for name in ("bronze_books", "bronze_ratings", "edition_quarantine", "rating_quarantine"):
        plan = _plan(getattr(queries, name)(spark, tables["sf0.001"]))
        assert "Exchange" not in plan, name
        assert "Python" not in plan and "ArrowEval" not in plan, name


def test_view_plan_prunes_and_aggregates_partially(spark, tables):
    df = queries.authors_view(spark, tables["sf0.001"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    text = df._jdf.queryExecution().toString()
    assert "ReadSchema: struct<isbn:string,run_id:bigint,fetched_at:timestamp,result:string,body:string>" in text
    for pushed in ("IsNotNull(isbn)", "EqualTo(result,OK)"):
        assert pushed in text
    physical = _plan(df)
    assert physical.count("Exchange") == 3
    assert "partial_max" in text and "partial_sum" in text
    assert "collect_set" not in text and "flatten" not in text


def test_group_limits_apply_before_the_shuffle(spark, tables):
    for name, fn in (("work_rank_by_year", "rank"), ("ratings_sample_by_work", "row_number")):
        lines = _plan(getattr(queries, name)(spark, tables["sf0.001"])).splitlines()
        final = next(i for i, l in enumerate(lines) if "WindowGroupLimit" in l and "Final" in l)
        partial = next(i for i, l in enumerate(lines) if "WindowGroupLimit" in l and "Partial" in l)
        assert fn in lines[final], name
        assert any("Exchange" in l for l in lines[final:partial]), name


def test_unusable_keys_are_spread_not_split(spark, tables):
    for name in ("ratings_enriched", "pending_isbns"):
        plan = _plan(getattr(queries, name)(spark, tables["sf0.001"]))
        assert plan.count("FileScan parquet") == 2, name
        assert "_usable" in plan, name


def test_history_compaction_job(spark, tables, scratch_dir):
    from librarium.plans.pipeline import compact_history, write_enriched_ratings

    lake = Lake(f"{scratch_dir}/lake-{uuid.uuid4().hex}")
    history = RawTables(spark, tables["odd"]).lookup_responses
    history.write.partitionBy("run_id").parquet(lake.lookup_history)
    report = compact_history(spark, lake)
    distinct = history.distinct().count()
    assert report.counts["history_rows_before"] == history.count() > distinct
    assert report.counts["history_rows_after"] == distinct
    current = LakeTable(spark, lake.lookup_history).location()
    assert any(p.name.startswith("run_id=") for p in Path(current.replace("file:", "")).iterdir())
    report = write_enriched_ratings(RawTables(spark, tables["sf0.001"]), lake)
    assert report.counts["enriched_ratings"] == RawTables(spark, tables["sf0.001"]).rating_dump.count()
