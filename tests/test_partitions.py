"""Large tables are dealt to more tasks, with the same results."""

from librarium.operators.partitions import tasks_for
from librarium.operators.sampling import stratified_sample
from librarium.plans import ratings

SCHEMA = "work_key string, edition_key string, rating string, date date"


def test_the_number_of_tasks_grows_with_the_table(spark):
    cores = spark.sparkContext.defaultParallelism
    assert tasks_for(spark.range(3), 10) == cores
    assert tasks_for(spark.range(1001), 10) == 101


def test_a_sample_does_not_depend_on_the_number_of_tasks(spark):
    rows = spark.range(600).selectExpr("id % 3 as work", "id % 7 as stars")
    draws = [sorted(map(tuple, stratified_sample(rows, ["work"], 20, tasks=n).collect())) for n in (None, 1, 13)]
    assert len(draws[0]) == 60 and draws[0] == draws[1] == draws[2]


def _shuffles(df):
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange" in line]


def test_ratings_are_dealt_by_the_size_of_the_table(spark, monkeypatch):
    monkeypatch.setattr(ratings, "tasks_for", lambda rows: 37)
    rows = spark.createDataFrame([], SCHEMA)
    rows = rows.union(spark.range(40).selectExpr("'w'", "'e'", "'5'", "date_add(date'2020-01-31', cast(id as int) * 40)"))
    (trend,) = _shuffles(ratings.work_rating_trend(rows))
    assert ", 37)" in trend
    assert any(", 37)" in line for line in _shuffles(ratings.ratings_sample_by_work(rows)))
