"""The corpus pipeline over the sample tables, and its stages over small made-up rows."""

from collections import Counter

import corpus_pipeline
import pytest

COLUMNS = "doc_id long, text string, source string, _row long, number int, row string, score double, size int, `a.b` int"


@pytest.fixture(scope="module")
def odd(spark):
    """Null and repeated ids, repeated rows, null and empty texts, and columns with names the code might use."""
    good = "Plain sentences about one thing after another, told in order and without any haste."
    texts = [(1, good), (1, "Other words of a different kind."), (None, good + " More."), (None, None), (2, ""), (2, "x " * 5000), (3, good), (3, good)]
    return spark.createDataFrame([(k, t, [None, "a", "b"][n % 3], n, n, "r", 0.5, n, n) for n, (k, t) in enumerate(texts)], COLUMNS)


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def test_stages_keep_the_columns_and_pack_the_rest(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns, kept = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, root).checkpoint()
        assert docs.columns == columns
        assert 0 < docs.count() <= kept, name
        kept = docs.count()
    result = corpus_pipeline.run(spark, root)
    assert result.columns[:3] == ["doc_id", "piece", "start"]
    assert {r.doc_id for r in result.collect()} <= {r.doc_id for r in docs.collect()}


def test_stages_judge_rows_and_keep_every_column(spark, data_dir, odd):
    root, given = f"{data_dir}/sf0.001", rows_of(odd)
    for name, stage in corpus_pipeline.STAGES[:4]:
        for docs in (odd, odd.where("false")):
            left = stage(spark, docs, root)
            assert left.columns == odd.columns and rows_of(left).keys() <= given.keys(), name
    assert rows_of(corpus_pipeline.drop_copies(spark, odd, root)).keys() == {r for r in given if r[3] not in (6, 7, 2)}
    assert corpus_pipeline.pack(spark, odd, root).where("piece = 0").count() == odd.count()


def test_copies_are_dropped_row_by_row(spark):
    text, other = "one two three four five six seven", "a text of its own that nothing else is like"
    rows = [(2, text), (2, text), (None, text), (2, other), (1, text), (None, "no id and no copy of it")]
    left = corpus_pipeline.drop_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, left.collect()), key=str) == sorted([(1, text), (2, other), rows[5]], key=str)


def test_classifiers_filter_rows_by_their_labels(spark, tmp_path):
    """Made-up texts: the rude ones and the listed ones carry words that no others have."""
    kinds = [("awful nasty slurs thrown around", 1, 1), ("gentle story of a morning walk", 0, 1), ("buy cheap pills click here", 0, 0)]
    docs = [(k, f"{kinds[k % 3][0]} number {k} {'and so on ' * (k % 5)}") for k in range(300)]
    frame = spark.createDataFrame([*docs, (None, docs[0][1]), (1, docs[0][1])], "doc_id long, text string")
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, kinds[k % 3][1], kinds[k % 3][2]) for k in range(300)], "doc_id long, toxic int, quality int").write.parquet(
        f"{tmp_path}/labels.parquet")
    polite, good = corpus_pipeline.drop_toxic(spark, frame, str(tmp_path)), corpus_pipeline.keep_good(spark, frame, str(tmp_path))
    assert rows_of(polite) == Counter(x for x in docs if x[0] % 3)
    assert rows_of(good) == Counter([*(x for x in docs if x[0] % 3 < 2), (None, docs[0][1]), (1, docs[0][1])])


def test_repeated_ids_reach_the_target_of_their_own_source(spark):
    rows = [(7, "word " * (k % 5 + 1), "ab"[k % 2]) for k in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix(spark, docs, "").selectExpr("source", "size(split(trim(text), ' ')) as n").groupBy("source").sum("n")
    total = sum(k % 5 + 1 for k in range(400))
    assert {s: round(n / total, 1) for s, n in mixed.collect()} == {"a": 0.7, "b": 0.3}
