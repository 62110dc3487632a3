"""Boolean trigram queries that every match of a regular expression satisfies."""

from __future__ import annotations

from itertools import product
from re import _parser as patterns

# A query is a list of clauses that must all hold; a clause holds if one of its
# sets of trigrams is in the text as a whole. No clause means: any text may match.
Query = list[frozenset[frozenset[str]]]

_MOST_STRINGS = 64


def trigram_query(pattern: str) -> Query:
    """The query for ``pattern``, in lower case, for texts in lower case."""
    strings, query = _read(patterns.parse(pattern))
    return query + _clause(strings)


def _clause(strings: set[str]) -> Query:
    sets = frozenset(frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings)
    return [sets] if all(sets) else []


def _read(parsed) -> tuple[set[str] | None, Query]:
    """The strings that end a match of ``parsed`` so far, and the clauses found before them.

    Strings grow while few alternatives exist; then their trigrams become a
    clause and new strings begin.
    """
    strings, query = {""}, []
    for kind, value in parsed:
        options, more = _options(str(kind), value)
        if options and len(strings) * len(options) <= _MOST_STRINGS and not more:
            strings = {a + b for a, b in product(strings, options)}
        else:
            query += _clause(strings) + more
            strings = options or {""}
    return strings, query


def _options(kind: str, value) -> tuple[set[str] | None, Query]:
    """All strings that one part can match, or None if they are many, and clauses that hold besides."""
    if kind == "LITERAL":
        return {chr(value).lower()}, []
    if kind == "IN" and len(value) <= 8 and all(str(k) == "LITERAL" for k, _ in value):
        return {chr(v).lower() for _, v in value}, []
    if kind == "SUBPATTERN":
        return _whole(value[-1])
    if kind == "BRANCH":
        found = [_whole(part) for part in value[1]]
        if all(options and not query for options, query in found):
            return set().union(*(options for options, _ in found)), []
        return None, []
    if kind in ("MAX_REPEAT", "MIN_REPEAT"):
        least, most, part = value
        options, query = _whole(part)
        if (least, most) == (0, 1) and options and not query:
            return options | {""}, []
        if least == most and options and not query and len(options) ** least <= _MOST_STRINGS:
            return {"".join(p) for p in product(options, repeat=least)}, []
        return None, query + _clause(options or {""}) if least else []
    return None, []


def _whole(part) -> tuple[set[str] | None, Query]:
    """Like ``_options`` for a sequence; its strings are complete only if nothing ended before them."""
    strings, query = {""}, []
    for kind, value in part:
        options, more = _options(str(kind), value)
        if not options or more or len(strings) * len(options) > _MOST_STRINGS:
            strings, query = _read(part)
            return None, query + _clause(strings)
        strings = {a + b for a, b in product(strings, options)}
    return strings, query
