"""Every stage of the corpus pipeline on small made-up tables with odd rows."""

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES


@pytest.fixture
def tables(spark, tmp_path) -> str:
    """Labels that call texts with an invented insult toxic, and one benchmark item."""
    labels = [(i, int(i % 2)) for i in range(100, 160)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    items = [(1, " ".join(f"question{i}" for i in range(20))), (2, None)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def made_up_documents(spark):
    def words(name, n):
        return " ".join(f"{name}{i}" for i in range(n))

    rows = [(i, f"plain{i} remark{i} about{i} things{i} " + "you utter blorgface " * (i % 2)) for i in range(100, 160)]
    rows += [
        (1, words("first", 200)),
        (2, words("first", 195)),  # a near copy of 1
        (3, f"{words('shared', 40)} {words('third', 60)}"),
        (4, f"{words('shared', 40)} {words('fourth', 60)}"),
        (5, f"see {words('question', 20)}"),  # a benchmark item
        (6, None),
        (7, ""),
        (8, words("long", 5000)),
        (None, "no id at all"),
    ]
    rows = [(i, t, None if t is None else len(t), None) for i, t in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, n_chars long, row string")


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, tables):
    docs, left = made_up_documents(spark), []
    for _, stage in STAGES[:-1]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns
        docs = corpus_pipeline.stored(kept, "kept")
        left.append({r.doc_id: r for r in docs.collect()})
    even = set(range(100, 160, 2))
    assert set(left[0]) == even | {None, *range(1, 9)}
    assert set(left[1]) == set(left[2]) == set(left[0]) - {2}
    assert left[2][3].text.split()[0] == "third0" and left[2][3].n_chars == len(left[2][3].text)
    assert left[2][4].text.split()[0] == "fourth0"
    assert set(left[3]) == set(left[2]) - {5}
    packed = STAGES[-1][1](spark, docs, tables).collect()
    assert {r.doc_id for r in packed} == set(left[3])


def test_repeated_rows_keep_one_text_and_columns_their_values(spark, tables):
    """Columns named like the operators' own results, ids that repeat or are missing."""
    text, other = (" ".join(f"{name}{i}" for i in range(60)) for name in ("again", "other"))
    near = text.replace("again30", "changed")
    rows = [(1, text), (1, text), (2, near), (1, other), (None, "no id " + text), (None, "no id " + text), (7, "short"), (8, "")]
    names = "doc_id long, text string, score double, n_words long, row_key string, predicted int"
    docs = spark.createDataFrame([(i, t, 0.25, 77, "k", 1) for i, t in rows], names).repartition(3)
    for _, stage in STAGES[1:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, tables), "kept")
    got = docs.collect()
    assert sorted((r.doc_id, r.text) for r in got) == sorted([(1, text), (1, other), (7, "short"), (8, "")])
    assert {(r.score, r.n_words, r.row_key, r.predicted) for r in got} == {(0.25, 77, "k", 1)}


def test_stages_take_an_empty_table(spark, tables):
    docs = made_up_documents(spark).where("false")
    for _, stage in STAGES:
        assert stage(spark, docs, tables).count() == 0
