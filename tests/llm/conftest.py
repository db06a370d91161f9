"""Small made-up documents with odd rows, shared by the text operators' tests."""

import random

import pytest

LONG = " ".join(f"word{i}" for i in range(60))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Null, empty, blank, repeated, very long and near-equal texts, all invented."""
    chance = random.Random(7)
    words = [f"w{i}" for i in range(300)]
    texts = [" ".join(chance.choices(words, k=n)) for n in (3, 40, 90, 200, 5000)]
    base = texts[3].split()
    near = " ".join([*base[:100], "changed", *base[101:]])
    texts += [None, "", " \n\t", near, texts[3], f"{LONG} tail one", f"head two\n{LONG}", "Á b-c 'quoted' ß 1,2"]
    return list(enumerate(texts)) + [(3, texts[3])]


@pytest.fixture(scope="session")
def docs(spark, odd_rows):
    """The odd rows with columns whose names clash with the operators' own."""
    rows = [(i, t, "x", 1.5, i) for i, t in odd_rows]
    return spark.createDataFrame(rows, "doc_id long, text string, row string, score double, key long").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
