"""A catalog job that learns from the data, built on Spark ML.

category_prediction: a TF-IDF text classifier learns the
service's first category from catalog titles and subjects of books the service
categorized (multinomial naive Bayes by default), then predicts a category
for live editions it did not.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import scratch_root
from .bronze import book_identifiers
from .catalog import current_edition_records


def _document(title: Column, subjects: Column) -> Column:
    return F.concat_ws(" ", title, F.concat_ws(" ", F.coalesce(subjects, F.array().cast("array<string>"))))


def category_training_set(edition_dump: DataFrame, books: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(labeled, unlabeled) live editions: labeled ones have a Silver row with a
    first category; unlabeled ones have none, for want of an ISBN or of an answer."""
    records = current_edition_records(edition_dump, ["title", "subjects", "isbn_10", "isbn_13"])
    current = records.select(
        "key",
        "title",
        book_identifiers(F.col("isbn_10"), F.col("isbn_13"))[-1],
        _document(F.col("title"), F.col("subjects")).alias("text"),
    )
    labels = books.select("isbn", F.get(F.col("categories"), 0).alias("label")).where(
        F.col("label").isNotNull()
    ).dropDuplicates(["isbn"])
    scratch_root(edition_dump.sparkSession)
    joined = current.join(labels, "isbn", "left").checkpoint()  # fitting reads it several times
    return joined.where(F.col("label").isNotNull()), joined.where(F.col("label").isNull()).drop("label")


def category_model(
    labeled: DataFrame, classifier: str = "naive_bayes", features: int = 1 << 16, iterations: int = 30
) -> PipelineModel:
    """Fit the text-to-category pipeline on labeled editions (columns text, label).

    Multinomial naive Bayes trains in one aggregation pass over the data;
    ``classifier="logistic"`` trades ``iterations`` passes for a few points of
    accuracy.
    """
    if classifier == "logistic":
        model = LogisticRegression(
            featuresCol="features", labelCol="label_index", maxIter=iterations, regParam=0.01, family="multinomial"
        )
    else:
        model = NaiveBayes(featuresCol="features", labelCol="label_index", modelType="multinomial")
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="label", outputCol="label_index", handleInvalid="keep"),
            RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=features),
            IDF(inputCol="tf", outputCol="features"),
            model,
        ]
    )
    return pipeline.fit(labeled)


def predict_categories(model: PipelineModel, editions: DataFrame) -> DataFrame:
    """key, isbn, title, predicted_category and its probability."""
    labels = model.stages[0].labels
    scored = model.transform(editions)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    return to_label.transform(scored).select(
        "key", "isbn", "title", "predicted_category",
        F.array_max(vector_to_array(F.col("probability"))).alias("confidence"),
    )


def category_prediction(edition_dump: DataFrame, books: DataFrame) -> DataFrame:
    """Predicted service category for live editions the service did not categorize."""
    labeled, unlabeled = category_training_set(edition_dump, books)
    return predict_categories(category_model(labeled), unlabeled)
