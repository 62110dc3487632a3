import pytest
from pyspark.sql import functions as F
from keyspan.llm.mixing import mixed
from keyspan.llm.sharding import sharded
from tests.llm.conftest import prose


def test_mixing_reaches_the_weights(spark, odd_docs, no_docs):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4 == 0, "b").otherwise("a").alias("source"))
    weights = spark.createDataFrame([("a", 1.0), ("b", 3.0), ("c", 9.0)], "source string, weight double")
    got = {r.source: r["count"] for r in mixed(docs, weights).groupBy("source").count().collect()}
    assert abs(got["a"] - 5000) < 300 and abs(got["b"] - 15_000) < 500
    # A Poisson count of mean 3 is 0 for one in e^3 documents.
    assert abs(5000 - mixed(docs, weights).where("source = 'b'").select("doc_id").distinct().count() - 5000 * 0.0498) < 60
    assert mixed(odd_docs).columns == odd_docs.columns and mixed(no_docs).count() == 0


@pytest.mark.parametrize("limit", [10_000, 700])
def test_shards_fit(spark, odd_docs, no_docs, limit):
    docs = spark.createDataFrame([(i, prose(i, 5 + i % 90)) for i in range(400)] + [(7, "x" * 90)] * 30, "doc_id long, text string")
    got = sharded(docs, limit)
    assert got.count() == 430
    assert got.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("b")).where(F.col("b") > limit).count() == 0
    assert sharded(odd_docs).count() == 12 and sharded(odd_docs).columns == odd_docs.columns and sharded(no_docs).count() == 0


def test_pipeline_stages(spark, tmp_path):
    import corpus_pipeline

    test = prose(500, 30)
    rows = [(i, prose(i, 60) + (" you zorgface" if i % 5 == 0 else "")) for i in range(100)]  # made-up insults
    rows += [(200, rows[1][1]), (201, rows[2][1] + " more"), (202, f"{prose(202, 40)} {test}")]
    docs = spark.createDataFrame([(d, t, "en", f"s{d % 3}", len(t)) for d, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.select("doc_id", F.lit(1).alias("quality"), F.col("text").contains("zorgface").cast("int").alias("toxic")).write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, test)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted(r.doc_id for r in docs.collect()) == [i for i in range(100) if i % 5]
    final = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in final.select("doc_id").collect()} <= {i for i in range(100) if i % 5} and "shard" in final.columns


def test_stages_keep_columns_that_are_named_like_their_own(spark, tmp_path):
    import corpus_pipeline

    texts = [prose(i, 60) for i in range(30)] + [None, "", " \n"]
    rows = [(i, t, f"s{i % 2}", i * 10, f"of{i}", i / 4, i * 3, [i]) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, key long, of string, score double, "
                                       "`a.b` long, row array<int>")
    labelled = [(i, prose(100 + i, 60) + (" you zorgface" if i % 5 == 0 else "")) for i in range(100)]  # made-up insults
    spark.createDataFrame(labelled, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(100)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(500, 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    empty = docs.where("false")
    for name, stage in corpus_pipeline.STAGES:
        docs, empty = stage(spark, docs, str(tmp_path)).checkpoint(), stage(spark, empty, str(tmp_path))
        got = [tuple(r)[:len(rows[0])] for r in docs.collect()]
        assert docs.columns[:len(rows[0])] == ["doc_id", "text", "source", "key", "of", "score", "a.b", "row"], name
        assert set(map(str, got)) <= set(map(str, rows)) and empty.count() == 0
        if name != "mixing" and name != "sharding":
            assert len(got) == len(rows), name


def test_documents_without_an_id_are_told_apart(spark, tmp_path):
    import corpus_pipeline

    test = prose(500, 30)
    texts = [prose(i, 60) for i in range(40)]
    rows = [(None, t) for t in texts] + [(None, texts[3]), (7, texts[4]), (None, f"{prose(202, 40)} {test}"), (None, "you zorgface")]
    docs = spark.createDataFrame([(d, t, "web") for d, t in rows], "doc_id long, text string, source string")
    labelled = [(i, prose(i, 60) + (" you zorgface" if i % 5 == 0 else "")) for i in range(100)]  # made-up insults
    spark.createDataFrame(labelled, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(100)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, test)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        left.append(sorted(r.text for r in docs.collect()))
    assert left == [sorted(t for _, t in rows[:-1]), sorted([*texts, rows[-2][1]]), sorted(texts)]
    assert {r.doc_id for r in docs.where(F.col("text") == texts[4]).collect()} == {7}
    # Each has a Poisson count of its own, 0 for one in e.
    copies = {r.text: r["count"] for r in mixed(docs).groupBy("text").count().collect()}
    assert 15 < len(copies) < 36 and len(set(copies.values())) > 1
    assert corpus_pipeline.assign_shards(spark, docs, str(tmp_path)).count() == 40
