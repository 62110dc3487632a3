"""Broker records landed as logs, over several starts."""

import datetime as dt

from keyspan.sources.broker import RECORD_SCHEMA
from keyspan.sources.logs import read_log
from keyspan.streaming.landing import landing_writers, record_files
from keyspan.streaming.runner import run_until_caught_up

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_topics_land_once_in_the_order_of_each_partition(spark, tmp_path):
    def record(topic, partition, offset, key, value):
        return (key, value, topic, partition, offset, T0 + dt.timedelta(seconds=offset))

    first = [record("a", 0, 0, b"k", "é ".encode()), record("a", 1, 0, None, b""), record("a", 0, 1, b"k", None), record("b", 0, 0, b"", b"x")]
    later = [first[1], first[2], record("a", 0, 2, b"k", "é ".encode()), record("a", 70, 0, b"n", b"new partition"), first[3]]
    for i, records in enumerate((first, later, later)):
        for topic in "ab":
            spark.createDataFrame([r for r in records if r[2] == topic], RECORD_SCHEMA).write.mode("append").parquet(f"{tmp_path}/in/{topic}")
        run_until_caught_up(landing_writers(record_files(spark, f"{tmp_path}/in", 1), "ab", f"{tmp_path}/logs", f"{tmp_path}/work"))
    landed = spark.read.parquet(f"{tmp_path}/logs/a.parquet").collect()
    assert sorted((r.partition, r.offset, r.key, r.value) for r in landed) == [
        (0, 0, "k", "é "), (0, 1, "k", None), (0, 2, "k", "é "), (1, 0, None, ""), (70, 0, "n", "new partition")]
    assert len({r.seq for r in landed}) == 5
    in_order = sorted((r for r in landed if r.partition == 0), key=lambda r: r.seq)
    assert [r.offset for r in in_order] == [0, 1, 2]
    assert [(r.key, r.value) for r in read_log(spark, f"{tmp_path}/logs", "b").collect()] == [("", "x")]
