"""Secrets in texts, found with a trigram index.

Every rule is a regular expression. From each one follows a Boolean query over
trigrams that any match must contain. The index holds, for all trigrams that
some rule asks for, the documents that contain them; intersecting these
postings leaves few documents for a rule, which are then verified. A rule
without mandatory trigrams reads all texts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyspan.llm.storage import sent_if_small, stored
from keyspan.llm.trigrams import trigram_query


class Rule(NamedTuple):
    """A kind of secret: its pattern, the group that holds its value and the value's least length."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


# Order matters: where spans begin together, the earlier kind comes first.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
BASE_KINDS = ("assign", "access", "hex")

_SPAN = "struct<start: int, rule: int, end: int, kind: string>"


def _query(rule: Rule, trigrams: str) -> Column | None:
    """The condition on a document's trigrams under which ``rule`` may match."""
    condition = None
    for clause in trigram_query(rule.pattern):
        any_of = F.lit(False)
        for needed in clause:
            all_of = F.lit(True)
            for t in sorted(needed):
                all_of &= F.array_contains(trigrams, t)
            any_of |= all_of
        condition = any_of if condition is None else condition & any_of
    return condition


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings ``(trigram, doc_id)`` of ``docs(doc_id, text)`` for the given trigrams, in lower case."""
    found = F.array_compact(F.array(*(F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in trigrams)))
    return docs.select("doc_id", F.lower("text").alias("lower")).select(F.explode(found).alias("trigram"), "doc_id")


def _spans(rule: Rule, number: int) -> Column:
    """The rule's spans in ``text``: lengths between and of the matches add up to their places."""
    pattern = F.lit(rule.pattern)
    between = F.transform(F.split("text", rule.pattern, -1), F.char_length)
    whole = F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), F.char_length)
    value = F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.group)), F.char_length)
    step = F.zip_with(F.arrays_zip(between.alias("gap"), whole.alias("size")), value,
                      lambda m, v: F.struct(m["gap"].alias("gap"), m["size"].alias("size"), v.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

    def add(state, m):
        begin = state["at"] + m["gap"]
        end = begin + F.coalesce(m["size"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(number).alias("rule"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        kept = F.when(m["value"] >= rule.least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    found = F.aggregate(step, start, add, lambda s: s["spans"])
    return F.when(F.col("text").rlike(rule.pattern), found).otherwise(F.array().cast(f"array<{_SPAN}>"))


def secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs(doc_id, text)``.

    ``spans`` lists ``(start, rule, end, kind)`` by start, then by the order of
    the rules; places count characters and ``end`` is exclusive. The matches
    of one rule do not overlap, those of two rules may. A null or empty text
    has none. Rows with equal ids are searched each for itself.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    queries = {r.kind: q for r in rules if (q := _query(r, "trigrams")) is not None}
    wanted = sorted({t for r in rules for clause in trigram_query(r.pattern) for s in clause for t in s})
    may = {r.kind: F.lit(True) for r in rules}
    if wanted:
        index = stored(trigram_index(docs, wanted), "trigram-postings")
        found = index.groupBy("doc_id").agg(F.collect_set("trigram").alias("trigrams"))
        kinds = F.array_compact(F.array(*(F.when(q, F.lit(k)) for k, q in queries.items())))
        candidates = stored(found.select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0), "candidates")
        candidates = candidates.withColumnRenamed("doc_id", "of")
        docs = docs.join(sent_if_small(candidates), F.col("doc_id").eqNullSafe(F.col("of")), "left")
        may |= {k: F.coalesce(F.array_contains("kinds", k), F.lit(False)) for k in queries}
    none = F.array().cast(f"array<{_SPAN}>")
    spans = [F.when(may[r.kind], _spans(r, n)).otherwise(none) for n, r in enumerate(rules)]
    return docs.select("doc_id", F.array_sort(F.concat(*spans)).alias("spans"))


def secret_spans(spark, base_dir: str) -> DataFrame:
    """Secrets in all documents: how many of each base kind, a digest of those, and all spans as text."""
    found = secrets(spark.read.parquet(f"{base_dir}/documents.parquet"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))

    def number(kind: str):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *(number(k) for k in BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))
