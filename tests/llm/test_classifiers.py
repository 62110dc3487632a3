import pyarrow as pa
from pyspark.sql import functions as F

from keyspan.llm.language import predict_languages, train_languages
from keyspan.llm.toxicity import _text_features, labelled_texts, toxicity_scores, train_toxicity
from tests.llm.conftest import prose


def test_toxicity_held_out_accuracy(spark):
    # Made-up insults among made-up words.
    rows = [(i, prose(i, 60) + (" you zorgface " if i % 4 == 0 else " ") + prose(i + 999, 40), int(i % 4 == 0)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train_toxicity(labelled_texts(docs, docs, F.col("doc_id") < 200))
    got = toxicity_scores(docs, model).where("doc_id >= 200").collect()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in got)


def test_toxicity_odd_rows(odd_docs, no_docs):
    labels = odd_docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    for learn in (F.lit(True), F.lit(False)):
        got = toxicity_scores(odd_docs, train_toxicity(labelled_texts(odd_docs, labels, learn)))
        assert got.count() == 12 and got.where("score between 0 and 1").count() == 12
        assert set(got.columns) == set(odd_docs.columns)
    assert toxicity_scores(no_docs, train_toxicity(labelled_texts(no_docs, labels, F.lit(True)))).count() == 0


def test_texts_of_a_batch_do_not_touch():
    texts = ["you zorg", "face", "", None, "zorgface x", "y ", "\u00e9t\u00e9"]

    def features(*rows):
        return [sorted(f.tolist()) for f in _text_features(pa.record_batch([pa.array(rows, pa.string())], names=["text"]))]

    assert features(*texts) == [features(t)[0] for t in texts]
    assert features("zorg")[0]


def test_languages_and_mixed_text(spark):
    other = str.maketrans("bdfgk", "xqwzj")
    rows = [(i, t := prose(i, 50), "aa") for i in range(60)] + [(i, prose(i, 50).translate(other), "bb") for i in range(100, 160)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = train_languages(docs.where("doc_id % 3 > 0"))
    mixed = spark.createDataFrame([(500, f"{prose(7, 75)} {prose(8, 25).translate(other)}")], "doc_id long, text string")
    got = {r.doc_id: r for r in predict_languages(docs.select("doc_id", "text").unionByName(mixed), model).collect()}
    assert all(got[d].lang_pred == lang for d, _, lang in rows)
    assert got[500].lang_pred == "aa" and abs(got[500].shares[0] - 0.75) < 0.03


def test_language_odd_rows(odd_docs, no_docs):
    got = {r.doc_id: r.lang_pred for r in predict_languages(odd_docs, train_languages(odd_docs)).collect()}
    assert got[1] == got[2] == got[3] == "und" and got[4] == got[10] == "en"
    assert {r.lang_pred for r in predict_languages(odd_docs, train_languages(no_docs)).collect()} == {"und"}
    assert predict_languages(no_docs, train_languages(odd_docs)).count() == 0
