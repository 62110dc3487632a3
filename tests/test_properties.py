"""Laws that hold for any vote log, checked on generated logs."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyspan.operators import ordered
from keyspan.plans import colours as C

from conftest import make_log

# Vote values made up for the test: valid votes in mixed case, unknown
# colours, missing fields and nulls.
USERS = ["ana", "ANA", "ben", "", "cy", "Dee"]
COLOURS = ["red", "Red", "green", "blue", "BLUE", "yellow", ""]
VALUES = st.one_of(
    st.builds(lambda u, c: f"{u},{c}", st.sampled_from(USERS), st.sampled_from(COLOURS)),
    st.sampled_from(["nocomma", "ana,", ",", "x,,red", None]),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(VALUES, min_size=1, max_size=40), st.integers(1, 8))
def test_colour_laws(spark, values, per_bucket):
    votes = make_log(spark, [(i * 3 + 1, None, v) for i, v in enumerate(values)])
    valid = C.valid_votes(votes)
    tally = {r["colour"]: r for r in C.colour_tallies(valid).collect()}
    users = valid.select("user").distinct().count()
    assert sum(r["users"] for r in tally.values()) == users
    for r in tally.values():
        assert r["users"] >= 0
        assert r["length_aggregate"] == r["length_reduce"] == r["users"] * len(r["colour"])
    b = ordered.plan_buckets(votes, "seq", rows_per_bucket=per_bucket)
    changes = C.colour_changes(valid, b)
    assert changes.filter(F.col("users") < 0).count() == 0
    last = {r["colour"]: r["users"] for r in changes.groupBy("colour")
            .agg(F.max_by("users", F.struct("seq", "weight")).alias("users")).collect()}
    assert last == {c: r["users"] for c, r in tally.items()}
