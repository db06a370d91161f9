"""Category prediction by held-out accuracy, and near-copy title detection."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from librarium.plans import ml
from librarium.plans.catalog import near_duplicate_titles
from librarium.plans.silver import silver_books
from librarium.sources.tables import RawTables


def test_category_model_beats_majority_class(spark):
    from .conftest import data_dir

    raw = RawTables(spark, str(data_dir() / "sf0.1"))
    labeled, unlabeled = ml.category_training_set(raw.edition_dump, silver_books(raw.lookup_responses))
    train, test = labeled.randomSplit([0.8, 0.2], seed=3)
    model = ml.category_model(train)
    scored = model.transform(test)
    accuracy = MulticlassClassificationEvaluator(labelCol="label_index", metricName="accuracy").evaluate(scored)
    counts = [r["count"] for r in labeled.groupBy("label").count().collect()]
    assert accuracy > max(counts) / sum(counts) + 0.1
    predicted = ml.predict_categories(model, unlabeled)
    assert predicted.count() == unlabeled.count()
    assert predicted.where(F.col("predicted_category").isNull()).count() == 0


def test_near_duplicate_titles(spark):
    # Edition lines made up for the test: variants of one title on three works
    # (case, padding, punctuation), a one-letter variant and an unrelated title.
    def line(key, title, work):
        return (
            f'/type/edition\t/books/{key}\t1\t2020\t{{"key":"/books/{key}","title":"{title}",'
            f'"works":[{{"key":"/works/{work}"}}],"revision":1}}'
        )

    lines = [
        line("OL1M", "The Lighthouse of Tides", "OL1W"),
        line("OL2M", "  the LIGHTHOUSE of   tides ", "OL2W"),
        line("OL3M", "The Lighthouse of Tides!", "OL3W"),
        line("OL5M", "The Lighthouse of Tides", "OL1W"),
        line("OL4M", "The Lighthouse of Tide", "OL4W"),
        line("OL6M", "Quantum Gardening for Cats", "OL6W"),
    ]
    dump = spark.createDataFrame([(l, dt.date(2026, 10, 31)) for l in lines], "line string, dump_date date")
    got = {r["key"]: r for r in near_duplicate_titles(dump).collect()}
    assert set(got) == {"OL1M", "OL2M", "OL3M", "OL5M"}
    assert {r["group_key"] for r in got.values()} == {"the lighthouse of tides"}
    assert got["OL1M"]["group_works"] == 3
    assert got["OL1M"]["group_titles"] == 3
    assert got["OL1M"]["group_editions"] == 4
