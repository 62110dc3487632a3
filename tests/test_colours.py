from pyspark.sql import functions as F

from keyspan.operators import ordered
from keyspan.plans import colours as C

# Votes made up for the test, covering case folding, retraction to zero,
# extra fields, unknown colours, untrimmed fields, empty users and repeats.
VOTES = [
    (0, None, "Ana,Blue"), (1, None, "ben,green"), (2, None, "ANA,red"), (3, None, "cy,red,extra"),
    (4, None, "ben,yellow"), (5, None, "nocomma"), (6, None, "dee, red"), (7, None, "eve,,red"),
    (8, None, ",green"), (9, None, "cy,RED"), (10, None, "ana,"), (11, None, ","), (12, None, None),
    (13, None, ""), (14, None, "fay,red "), (15, None, "gus,,"),
]


def test_tallies_and_lengths(log):
    valid = C.valid_votes(log(VOTES))
    got = {r["colour"]: tuple(r)[1:] for r in C.colour_tallies(valid).collect()}
    assert got == {"blue": (0, 0, 0), "green": (2, 10, 10), "red": (2, 6, 6)}


def test_valid_votes_and_errors(log):
    votes = log(VOTES)
    assert [tuple(r) for r in C.valid_votes(votes).orderBy("seq").collect()] == [
        (0, "ana", "blue"), (1, "ben", "green"), (2, "ana", "red"), (3, "cy", "red"),
        (8, "", "green"), (9, "cy", "red")]
    assert [tuple(r) for r in C.vote_quarantine(votes).orderBy("seq").collect()] == [
        (10, "ana,", "missing_field"), (11, ",", "missing_field"), (12, None, "null_value"),
        (15, "gus,,", "missing_field")]
    outcomes = {r["outcome"]: r["records"] for r in C.vote_outcomes(votes).collect()}
    assert outcomes == {"error": 4, "no_comma": 2, "bad_colour": 4, "valid": 6}


def test_changelog_default_and_unchanged(log):
    votes = log(VOTES)
    b = ordered.plan_buckets(votes, "seq", rows_per_bucket=3)
    rows = [tuple(r) for r in C.colour_changes(C.valid_votes(votes), b).orderBy("seq", "weight").collect()]
    assert rows == [(0, 1, "blue", 1), (1, 1, "green", 1), (2, -1, "blue", 0), (2, 1, "red", 1),
                    (3, 1, "red", 2), (8, 1, "green", 2)]
    rows = [tuple(r) for r in C.colour_changes(C.valid_votes(votes), b, emit_unchanged=True)
            .orderBy("seq", "weight").collect()]
    assert rows[-2:] == [(9, -1, "red", 1), (9, 1, "red", 2)]


def test_switches_and_current(log):
    votes = log(VOTES)
    b = ordered.plan_buckets(votes, "seq", rows_per_bucket=2)
    sw = {(r["from_colour"], r["to_colour"]): r["switches"] for r in C.colour_switches(C.valid_votes(votes), b).collect()}
    assert sw == {(None, "blue"): 1, (None, "green"): 2, ("blue", "red"): 1, (None, "red"): 1}
    cur = {r["user"]: (r["colour"], r["seq"]) for r in C.current_colours(C.valid_votes(votes)).collect()}
    assert cur == {"ana": ("red", 2), "ben": ("green", 1), "cy": ("red", 9), "": ("green", 8)}


def test_changelog_laws_on_landed_votes(spark, data_dir):
    votes = C.read_log(spark, f"{data_dir}/sf0.001", "colour_votes")
    valid = C.valid_votes(votes)
    b = ordered.plan_buckets(votes, "seq", rows_per_bucket=5)
    ch = C.colour_changes(valid, b)
    assert ch.filter(F.col("users") < 0).count() == 0
    last = ch.groupBy("colour").agg(F.max_by("users", F.struct("seq", "weight")).alias("users"))
    snap = C.colour_tallies(valid).select("colour", "users")
    assert last.exceptAll(snap).count() == 0 and snap.exceptAll(last).count() == 0
    one = C.colour_changes(valid, ordered.plan_buckets(votes, "seq"))
    assert one.exceptAll(ch).count() == 0 and ch.exceptAll(one).count() == 0
