import tempfile

from keyspan.plans import balances, colours, enrichment, jobs, words


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_batch_jobs_write_their_outputs(spark, data_dir):
    base = f"{data_dir}/odd"
    out = tempfile.mkdtemp(prefix="keyspan-jobs-")
    w = jobs.run_word_count(spark, base, f"{out}/wc")
    assert _same(spark.read.parquet(w["word_counts"]), words.word_count(spark, base))
    assert spark.read.parquet(w["bad_records"]).count() == words.read_log(spark, base, "text_lines").filter("value is null").count()
    c = jobs.run_favourite_colour(spark, base, f"{out}/fc")
    assert _same(spark.read.parquet(c["colour_counts"]), colours.favourite_colour(spark, base))
    assert _same(spark.read.parquet(c["quarantine"]), colours.vote_quarantine_query(spark, base))
    b = jobs.run_bank_balance(spark, base, f"{out}/bb")
    assert _same(spark.read.parquet(b["balances"]), balances.balance_json_export(spark, base))
    e = jobs.run_enrichment(spark, base, f"{out}/en")
    assert _same(spark.read.parquet(e["inner"]), enrichment.enrich_purchases_inner(spark, base))
    assert _same(spark.read.parquet(e["left"]), enrichment.enrich_purchases_left(spark, base))
