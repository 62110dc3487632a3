from pyspark.sql import Observation
from pyspark.sql import functions as F

from keyspan.operators.records import (audit_lines, filter_records, flat_map_values, map_values,
                                       observe_counts, select_key)


def test_record_operators(log):
    df = log([(0, None, "a b"), (1, "k", ""), (2, "k", None)])
    rekeyed = select_key(map_values(df, F.upper("value")), F.coalesce("key", F.lit("none")))
    assert [tuple(r) for r in rekeyed.select("seq", "key", "value").orderBy("seq").collect()] == [
        (0, "none", "A B"), (1, "k", ""), (2, "k", None)]
    kept = filter_records(df, F.col("value").isNotNull())
    assert kept.count() == 2
    flat = flat_map_values(kept, F.split("value", " "), column="word")
    assert [tuple(r) for r in flat.select("seq", "pos", "word").orderBy("seq", "pos").collect()] == [
        (0, 0, "a"), (0, 1, "b"), (1, 0, "")]
    assert dict(flat.dtypes)["pos"] == "int"
    lines = audit_lines(kept, F.col("seq").cast("string"), F.col("value")).select("line").collect()
    assert sorted(r["line"] for r in lines) == ["key: 0 value a b", "key: 1 value "]


def test_in_flight_counts(log):
    df = log([(0, None, "x"), (1, None, None), (2, None, "y")])
    obs = Observation("audit")
    out = df.observe(obs, F.count(F.lit(1)).alias("rows"), F.count("value").alias("values"))
    assert out.count() == 3
    assert obs.get == {"rows": 3, "values": 2}
    named = observe_counts(df, "audit_named", {"rows": F.count(F.lit(1))})
    assert named.count() == 3
