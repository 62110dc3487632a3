"""Favourite-colour jobs over the vote log.

Votes ``user,colour`` are validated and re-keyed by user; each user's latest
valid vote is their current colour, and the job publishes how many users
currently favour each colour. A new vote retracts the user's old colour, so a
colour's count can fall, and a colour whose users all left stays with 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyspan.functions.votes import OUTCOME_VALID, OUTCOMES, parse_votes
from keyspan.operators import ordered
from keyspan.operators.records import audit_lines, filter_records
from keyspan.operators.tables import latest_per_key, signed_deltas
from keyspan.session import prepare, written
from keyspan.sources.logs import COLOUR_VOTES, read_log


# --- building blocks -------------------------------------------------------

def parsed_votes(votes: DataFrame) -> DataFrame:
    """Every vote with ``user, colour, outcome, reason``.

    Each value is parsed once, however many later filters and projections
    use its fields (see ``keyspan.functions.votes.parse_votes``).
    """
    return parse_votes(votes.select("seq", "key", "value"))


def valid_votes(votes: DataFrame) -> DataFrame:
    """``seq, user, colour`` for every valid vote (repeats included)."""
    return filter_records(parsed_votes(votes), F.col("outcome") == OUTCOME_VALID).select("seq", "user", "colour")


def vote_quarantine(votes: DataFrame) -> DataFrame:
    """Votes that cannot be parsed: ``seq, value, reason``."""
    return parsed_votes(votes).filter(F.col("reason").isNotNull()).select("seq", "value", "reason")


def vote_outcomes(votes: DataFrame) -> DataFrame:
    """Records per check outcome; every outcome appears, with 0 if unseen."""
    counts = parsed_votes(votes).groupBy("outcome").agg(F.count(F.lit(1)).alias("records"))
    spark = votes.sparkSession
    domain = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return (domain.join(counts, "outcome", "left")
            .select("outcome", F.coalesce("records", F.lit(0)).cast("long").alias("records")))


def current_colours(valid: DataFrame) -> DataFrame:
    """The per-user table: ``user, colour, seq`` of each user's latest valid vote."""
    return latest_per_key(valid, ["user"], "seq", ["colour", "seq"])


def colour_tallies(valid: DataFrame, init: int = 0) -> DataFrame:
    """Per colour any valid vote named: current users and length aggregates.

    ``users`` counts users whose current colour it is; ``length_aggregate``
    starts from ``init`` and ``length_reduce`` from the first value, both
    summing the colour name's length over those users. One shuffle by user
    (each user contributes at most one row per colour they ever named), then
    a tiny one by colour.
    """
    per_user = valid.groupBy("user").agg(
        F.max_by("colour", "seq").alias("current"),
        F.collect_set("colour").alias("named"),
    )
    rows = per_user.select(F.explode("named").alias("colour"), "current")
    on = F.col("colour") == F.col("current")
    length = F.length("colour").cast("long")
    return rows.groupBy("colour").agg(
        F.sum(F.when(on, 1).otherwise(0)).cast("long").alias("users"),
        (F.lit(init).cast("long") + F.sum(F.when(on, length).otherwise(F.lit(0).cast("long")))).alias("length_aggregate"),
        F.coalesce(F.sum(F.when(on, length)), F.lit(0).cast("long")).alias("length_reduce"),
    )


def colour_changes(valid: DataFrame, buckets: ordered.RangeBuckets,
                   emit_unchanged: bool = False) -> DataFrame:
    """Every colour-count change in arrival order: ``seq, weight, colour, users``.

    A vote first retracts the user's old colour (weight -1) and then adds the
    new one (+1). A vote repeating the current colour emits nothing unless
    ``emit_unchanged``. Both the per-user step and the per-colour running
    count are range-split, so the few colours (and hot users) do not end up
    in single tasks.
    """
    prev = ordered.previous_value(valid, buckets, ["user"], ["seq"], "colour", "old")
    changed = F.col("old").isNull() | (F.col("old") != F.col("colour")) | F.lit(emit_unchanged)
    deltas = signed_deltas(prev.filter(changed), "seq", "old", "colour", "colour")
    res = ordered.running_totals(deltas, buckets, ["colour"], ["seq", "weight"], {"users": ("sum", "weight")})
    return res.select("seq", F.col("weight").cast("int").alias("weight"), "colour",
                      F.col("users").cast("long").alias("users"))


def colour_switches(valid: DataFrame, buckets: ordered.RangeBuckets) -> DataFrame:
    """How often users moved between colours (``from_colour`` null for a first vote)."""
    prev = ordered.previous_value(valid, buckets, ["user"], ["seq"], "colour", "from_colour")
    moved = prev.filter(F.col("from_colour").isNull() | (F.col("from_colour") != F.col("colour")))
    return (moved.groupBy("from_colour", F.col("colour").alias("to_colour"))
            .agg(F.count(F.lit(1)).alias("switches")))


# --- queries over a folder of landed logs -----------------------------------

def _votes(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return read_log(spark, base_dir, COLOUR_VOTES)


def favourite_colour(spark: SparkSession, base_dir: str) -> DataFrame:
    return colour_tallies(valid_votes(_votes(spark, base_dir))).select("colour", "users")


def favourite_colour_all_aggregates(spark: SparkSession, base_dir: str) -> DataFrame:
    return colour_tallies(valid_votes(_votes(spark, base_dir)))


def colour_length_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    return (colour_tallies(valid_votes(_votes(spark, base_dir)))
            .select("colour", F.col("length_aggregate").alias("length_total")))


def colour_length_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    return (colour_tallies(valid_votes(_votes(spark, base_dir)))
            .select("colour", F.col("length_reduce").alias("length_total")))


def favourite_colour_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    votes = _votes(spark, base_dir)
    return colour_changes(valid_votes(votes), ordered.plan_buckets(votes, "seq"))


def favourite_colour_changelog_unchanged(spark: SparkSession, base_dir: str) -> DataFrame:
    votes = _votes(spark, base_dir)
    return colour_changes(valid_votes(votes), ordered.plan_buckets(votes, "seq"), emit_unchanged=True)


def valid_votes_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The valid votes, written to a log keyed by user."""
    log = valid_votes(_votes(spark, base_dir)).select("seq", F.col("user").alias("key"), F.col("colour").alias("value"))
    return written(log, "user-colours").select("seq", F.col("key").alias("user"), F.col("value").alias("colour"))


def user_current_colour(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_colours(valid_votes(_votes(spark, base_dir)))


def vote_quarantine_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The votes that cannot be parsed, written to a quarantine table."""
    return written(vote_quarantine(_votes(spark, base_dir)), "vote-quarantine")


def vote_audit_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return vote_outcomes(_votes(spark, base_dir))


def colour_switches_query(spark: SparkSession, base_dir: str) -> DataFrame:
    votes = _votes(spark, base_dir)
    return colour_switches(valid_votes(votes), ordered.plan_buckets(votes, "seq"))


def valid_vote_audit_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One audit line per valid vote, written to an audit table."""
    valid = valid_votes(_votes(spark, base_dir))
    return written(audit_lines(valid, F.col("user"), F.col("colour")).select("seq", "line"), "vote-audit-lines")


# --- SQL statements of the same results (DuckDB dialect, logs as views) -----

_VOTES_SQL = r"""
WITH p AS (SELECT seq, value, strpos(value, ',') > 0 AS has_comma,
                  regexp_replace(lower(value), ',+$', '') AS s FROM colour_votes),
f AS (SELECT seq, value, has_comma,
             CASE WHEN s = '' THEN []::VARCHAR[] ELSE string_split(s, ',') END AS fields FROM p),
o AS (SELECT seq, value, fields[1] AS usr, fields[2] AS colour,
             CASE WHEN value IS NULL THEN 'error'
                  WHEN NOT has_comma THEN 'no_comma'
                  WHEN len(fields) < 2 THEN 'error'
                  WHEN fields[2] IN ('green', 'blue', 'red') THEN 'valid'
                  ELSE 'bad_colour' END AS outcome FROM f),
v AS (SELECT seq, usr AS "user", colour FROM o WHERE outcome = 'valid'),
cur AS (SELECT "user", arg_max(colour, seq) AS colour, max(seq) AS seq FROM v GROUP BY "user"),
named AS (SELECT DISTINCT colour FROM v),
tally AS (SELECT n.colour, CAST(count(c."user") AS BIGINT) AS users
          FROM named n LEFT JOIN cur c ON c.colour = n.colour GROUP BY n.colour),
pv AS (SELECT seq, "user", colour, lag(colour) OVER (PARTITION BY "user" ORDER BY seq) AS old FROM v)
"""

_CHANGES_SQL = """,
d AS (SELECT seq, -1 AS weight, old AS colour FROM mv WHERE old IS NOT NULL
      UNION ALL SELECT seq, 1 AS weight, colour FROM mv)
SELECT seq, CAST(weight AS INTEGER) AS weight, colour,
       CAST(sum(weight) OVER (PARTITION BY colour ORDER BY seq, weight ROWS UNBOUNDED PRECEDING) AS BIGINT) AS users
FROM d"""

FAVOURITE_COLOUR_SQL = _VOTES_SQL + "SELECT colour, users FROM tally"

FAVOURITE_COLOUR_ALL_AGGREGATES_SQL = _VOTES_SQL + """
SELECT colour, users, CAST(users * length(colour) AS BIGINT) AS length_aggregate,
       CAST(users * length(colour) AS BIGINT) AS length_reduce FROM tally"""

COLOUR_LENGTH_TOTAL_SQL = _VOTES_SQL + """
SELECT colour, CAST(users * length(colour) AS BIGINT) AS length_total FROM tally"""

FAVOURITE_COLOUR_CHANGELOG_SQL = (_VOTES_SQL + ", mv AS (SELECT * FROM pv WHERE old IS NULL OR old <> colour)"
                                  + _CHANGES_SQL)

FAVOURITE_COLOUR_CHANGELOG_UNCHANGED_SQL = _VOTES_SQL + ", mv AS (SELECT * FROM pv)" + _CHANGES_SQL

VALID_VOTES_SQL = _VOTES_SQL + "SELECT seq, \"user\", colour FROM v"

USER_CURRENT_COLOUR_SQL = _VOTES_SQL + "SELECT \"user\", colour, seq FROM cur"

VOTE_QUARANTINE_SQL = _VOTES_SQL + """
SELECT seq, value, CASE WHEN value IS NULL THEN 'null_value' ELSE 'missing_field' END AS reason
FROM o WHERE outcome = 'error'"""

VOTE_AUDIT_METRICS_SQL = _VOTES_SQL + """
SELECT k.outcome, CAST(count(o.seq) AS BIGINT) AS records
FROM (VALUES ('error'), ('no_comma'), ('bad_colour'), ('valid')) k(outcome)
LEFT JOIN o ON o.outcome = k.outcome GROUP BY k.outcome"""

COLOUR_SWITCHES_SQL = _VOTES_SQL + """
SELECT old AS from_colour, colour AS to_colour, CAST(count(*) AS BIGINT) AS switches
FROM pv WHERE old IS NULL OR old <> colour GROUP BY ALL"""

VALID_VOTE_AUDIT_LINES_SQL = _VOTES_SQL + """
SELECT seq, 'key: ' || "user" || ' value ' || colour AS line FROM v"""
