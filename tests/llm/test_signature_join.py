import re

import numpy as np
import pytest

from keyspan.llm.signature_join import _packed_by_range, _shared_shingles, similar_documents
from tests.llm.conftest import prose


def brute_force(rows):
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^ \t-\r]+", text.lower())
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    parent = {d: d for d in sets}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {(d, len(sets[d]), root(d)) for d in sets}


@pytest.mark.parametrize("part", [4_000_000, 150])
def test_equals_all_pairs(spark, part):
    rows = [(i, prose(i, 20 + i)) for i in range(20)]
    for i in range(20, 60):  # edited copies, some of them beyond the threshold
        words = prose(i % 4, 60).split()
        for k in range(i % 7):
            words[(i * 7 + k * 11) % 60] = f"edit{i}{k}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {tuple(r) for r in similar_documents(docs, part_shingles=part, range_shingles=part).collect()}
    assert got == brute_force(rows)


def test_odd_rows(odd_docs, no_docs):
    got = sorted(tuple(r) for r in similar_documents(odd_docs).where("doc_id is not null").select("doc_id", "component_id").collect())
    assert got == [(1, 1), (2, 2), (3, 3), (4, 4), (5, 4), (5, 4), (6, 4), (7, 7), (8, 7), (9, 9), (10, 10)]
    assert similar_documents(no_docs).count() == 0


def test_only_shingles_of_different_sets_leave_their_range():
    """Most rare shingles occur in one text alone, or in copies of it; these must not become rows."""
    rng = np.random.default_rng(3)
    shingle_sets = {k: np.unique(rng.integers(0, 1 << 63, 40, np.uint64) * np.uint64(2)) for k in range(1, 30)}
    shingle_sets[30] = np.append(shingle_sets[4][:3], shingle_sets[9][:2])
    names = [*shingle_sets, 7, 7, 4]  # copies that other tasks have seen
    ranges = {}
    for part in (names[:11], names[11:]):
        rows = _packed_by_range(np.array(part), np.array([len(shingle_sets[k]) for k in part]),
                                np.concatenate([shingle_sets[k] for k in part]), 5)
        for at, blob in zip(*(c.to_pylist() for c in rows.columns), strict=True):
            ranges.setdefault(at, []).append(blob)
    found = [pair for blobs in ranges.values() for pair in zip(*(x.tolist() for x in _shared_shingles(blobs)), strict=True)]
    assert set(ranges) == set(range(5))
    assert sorted(found) == sorted((int(s) >> 16, k) for of, n in ((4, 3), (9, 2)) for s in shingle_sets[of][:n] for k in (of, 30))
