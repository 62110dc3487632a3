"""Similarity self-join of documents by their word shingles, with signature trees.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold. The join is exact:

1. Documents with equal sets count as one.
2. Shingles are ordered from rare to common. Linked sets of about ``n``
   shingles must share several of their rarest ones, so only documents that
   share enough of those can have a partner; sharing them puts documents in
   one family. A passage that many documents hold is common and so falls out.
3. In each family a signature tree holds the documents, ordered by size. Its
   nodes carry the OR of their members' shingle bitmaps and the range of their
   sizes. The tree is traversed against itself: a pair of nodes whose bitmaps
   and sizes allow no similar pair is dropped with everything below it, and
   document pairs that survive are verified on their full sets. Documents that
   are connected already are not compared again.
4. A family too large for one task is cut into parts. Each part is joined on
   its own, then one document of every component found so far, then each pair
   of parts in which different components remain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyspan.llm.counters import bucket_counts
from keyspan.llm.packing import pack, steps, unpack
from keyspan.llm.storage import sent_if_small, stored
from keyspan.llm.words import folded, shingles, slices, words_of
from keyspan.operators.components import components

WIDTH = 5
PERCENT = 75
RARITY_BUCKETS = 1 << 22
PART_SHINGLES = 4_000_000
PACKED_SHINGLES = 1_000_000  # rare shingles that a task sorts and packs at once
RANGE_SHINGLES = 2_000_000  # rare shingles that are compared in one task
FANOUT = 16

_LISTED = pa.schema([("doc_id", pa.int64()), ("name", pa.int64()), ("n_shingles", pa.int64()), ("range", pa.int32()),
                     ("blob", pa.binary())])
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[int, np.ndarray]]:
    """``(doc_id, shingle set)`` of every row."""
    for batch in slices(batches):
        words = words_of(folded(batch.column("text")))
        for i, doc in enumerate(batch.column("doc_id").to_pylist()):
            yield doc, shingles(words.hashes[words.at[i]:words.at[i + 1]], width)


def _name(shingle_set: np.ndarray) -> int:
    """A 63-bit name of a set; equal sets have equal names."""
    total = int(np.bitwise_xor.reduce(shingle_set)) * 0x9E3779B97F4A7C15 + int(shingle_set.sum()) + len(shingle_set)
    return (total ^ total >> 40) & (1 << 63) - 1


def _packed_by_range(names: np.ndarray, sizes: np.ndarray, rare: np.ndarray, ranges: int) -> pa.RecordBatch:
    """The rare shingles of some sets, one row for each range of shingles.

    Set ``i`` has the next ``sizes[i]`` values of ``rare``. Of a shingle its upper 48 bits
    are kept: two that agree in them only make two sets possible partners.
    """
    rare = rare >> np.uint64(16)
    order = np.argsort(rare)
    rare, of = rare[order], np.repeat(np.arange(len(names)), sizes)[order]
    place = ((rare >> np.uint64(16)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
    edges = np.append(np.flatnonzero(np.diff(place, prepend=-1)), len(place))
    blobs = []
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        there = np.zeros(len(names), bool)
        there[of[a:b]] = True
        blobs.append(pack([steps(rare[a:b]), (np.cumsum(there) - 1)[of[a:b]], names[there]]))
    return pa.record_batch([pa.array(place[edges[:-1]], pa.int32()), pa.array(blobs, pa.binary())], names=["range", "blob"])


def _shared_shingles(blobs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """``(shingle, name)`` of the shingles in one range that sets of different names hold, each once."""
    parts = []
    for blob in blobs:
        rare, of, names = unpack(blob, 3)
        parts.append((np.cumsum(rare, dtype=np.uint64), names.view(np.int64)[of.astype(np.int64)]))
    rare, names = (np.concatenate(x) for x in zip(*parts, strict=True))
    del parts
    order = np.argsort(rare)
    rare, names = rare[order], names[order]
    same = rare[1:] == rare[:-1]
    on = np.append(same, False) | np.append(False, same)
    rare, names = rare[on], names[on]
    order = np.lexsort((names, rare))
    rare, names = rare[order], names[order]
    # Copies of a set have one name and count once.
    once = (np.diff(rare, prepend=~rare[:1]) != 0) | (np.diff(names, prepend=~names[:1]) != 0)
    rare, names = rare[once], names[once]
    same = rare[1:] == rare[:-1]
    on = np.append(same, False) | np.append(False, same) if len(rare) else np.zeros(0, bool)
    return rare[on].view(np.int64), names[on]


def _links(sets: list[np.ndarray], labels: list[int], percent: int) -> list[tuple[int, int]]:
    """Pairs of positions that connect all sets linked to each other, directly or through others.

    ``labels`` tells which sets are connected beforehand.
    """
    order = sorted(range(len(sets)), key=lambda i: (len(sets[i]), int(sets[i][0])))
    sizes = np.array([len(sets[i]) for i in order])
    bits = 1 << max(9, int(4 * np.median(sizes)).bit_length())
    parent = {i: i for i in range(len(sets))}

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    first: dict[int, int] = {}
    for i, label in enumerate(labels):
        parent[root(i)] = root(first.setdefault(label, i))

    maps = np.zeros((len(order), bits // 8), np.uint8)
    for row, i in enumerate(order):
        at = (sets[i] & np.uint64(bits - 1)).astype(np.int64)
        np.bitwise_or.at(maps[row], at >> 3, np.uint8(1) << (at & 7).astype(np.uint8))
    maps = maps.view(np.uint64)
    # Shingles of a set that share a bit with another of the same set.
    spare = sizes - np.bitwise_count(maps).sum(axis=1, dtype=np.int64)
    levels = [(maps, sizes, sizes, spare)]
    while len(levels[-1][0]) > 1:
        m, low, high, s = levels[-1]
        cut = np.arange(0, len(m), FANOUT)
        levels.append((np.bitwise_or.reduceat(m, cut), np.minimum.reduceat(low, cut),
                       np.maximum.reduceat(high, cut), np.maximum.reduceat(s, cut)))

    found = []
    pairs = [(len(levels) - 1, 0, 0)]
    while pairs:
        level, i, j = pairs.pop()
        if level == 0:
            a, b = order[i], order[j]
            if i != j and root(a) != root(b):
                shared = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                if 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                    parent[root(a)] = root(b)
                    found.append((a, b))
            continue
        m, low, high, s = levels[level - 1]
        left = np.arange(i * FANOUT, min((i + 1) * FANOUT, len(m)))
        right = np.arange(j * FANOUT, min((j + 1) * FANOUT, len(m)))
        if level == 1 and len({root(order[k]) for k in (*left, *right)}) == 1:
            continue
        common = np.bitwise_count(m[left, None] & m[None, right]).sum(axis=2, dtype=np.int64)
        most = np.minimum(common + s[left, None], common + s[None, right])
        most = np.minimum(most, np.minimum(high[left, None], high[None, right]))
        # |A & B| >= p |A | B|  means  |A & B| (1 + p) >= p (|A| + |B|), and |A & B| >= p max(|A|, |B|).
        may = (most * (100 + percent) >= percent * (low[left, None] + low[None, right])) & (
            100 * most >= percent * np.maximum(low[left, None], low[None, right]))
        if i == j:
            may &= left[:, None] <= right[None, :]
        pairs += [(level - 1, int(left[x]), int(right[y])) for x, y in np.argwhere(may)]
    return found


def _part_links(parts: DataFrame, percent: int) -> DataFrame:
    """Links inside each ``part`` of rows ``(part, name, label, shingles)``."""
    def link(table: pa.Table) -> pa.Table:
        names = table.column("name").to_pylist()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")]
        found = _links(sets, table.column("label").to_pylist(), percent)
        return pa.table([pa.array([names[a] for a, _ in found], pa.int64()),
                         pa.array([names[b] for _, b in found], pa.int64())], schema=_LINKS)

    return parts.groupBy("part").applyInArrow(link, "a long, b long")


def similar_documents(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT,
                      part_shingles: int = PART_SHINGLES, range_shingles: int = RANGE_SHINGLES) -> DataFrame:
    """``(doc_id, n_shingles, component_id)`` for every row of ``docs(doc_id, text)``.

    ``n_shingles`` is the number of distinct shingles of ``width`` words; a
    text with fewer words is one shingle as a whole. Documents whose sets have
    a Jaccard similarity of at least ``percent`` / 100 are linked, and
    ``component_id`` is the smallest document id that links reach.

    A null, empty or blank text has no shingle and is linked with nothing.
    Repeated rows come back once each; an empty table gives an empty result.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    counts = bucket_counts(docs, lambda b: (s for _, s in _sets(iter([b]), width)), RARITY_BUCKETS)
    # About as many shingles as count as rare below.
    ranges = 1 + int(counts.sum(dtype=np.int64)) * (110 - percent) // 100 // range_shingles
    # Only the order of the counts matters; those beyond their limit are told apart by the shingles themselves.
    rarity = spark.sparkContext.broadcast(counts)

    def rare_shingles(batches):
        seen = set()
        rows, names, kept, size = [], [], [], 0

        def listed():
            columns = [pa.array(x, pa.int64()) for x in zip(*rows, strict=True)]
            return pa.record_batch([*columns, pa.nulls(len(rows), pa.int32()), pa.nulls(len(rows), pa.binary())], schema=_LISTED)

        def packed():
            found = _packed_by_range(np.array(names), np.array([len(k) for k in kept]), np.concatenate(kept), ranges)
            return pa.record_batch([*[pa.nulls(len(found), pa.int64())] * 3, *found.columns], schema=_LISTED)

        for doc, s in _sets(batches, width):
            name, n = None, len(s)
            if n:
                name = _name(s)
                if name not in seen:
                    seen.add(name)
                    # Linked sets share at least as many shingles of this length of the order as ``needed`` says.
                    length = min(n, n - -(-percent * n // 100) + 1 + n // 10)
                    common = rarity.value[(s & np.uint64(RARITY_BUCKETS - 1)).astype(np.int64)]
                    names.append(name)
                    kept.append(s[np.lexsort((s, common))[:length]])
                    size += length
            rows.append((doc, name, n))
            if len(rows) == 2000:
                yield listed()
                rows.clear()
            if size >= PACKED_SHINGLES:
                yield packed()
                names, kept, size = [], [], 0
        if rows:
            yield listed()
        if names:
            yield packed()

    def shared_shingles(batches):
        blobs = [blob.as_py() for batch in batches for blob in batch.column("blob")]
        if blobs:
            rare, names = _shared_shingles(blobs)
            for k in range(0, len(rare), 100_000):
                yield pa.record_batch([pa.array(rare[k:k + 100_000]), pa.array(names[k:k + 100_000])], names=["shingle", "name"])

    table = stored(docs.mapInArrow(rare_shingles, "doc_id long, name long, n_shingles long, range int, blob binary"),
                   "rare-shingles")
    listed = table.where("blob is null").select("doc_id", "name", "n_shingles")
    sets = listed.where("name is not null").groupBy("name").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n"))
    postings = stored(table.where("blob is not null").select("range", "blob").repartitionById(ranges, "range")
                      .mapInArrow(shared_shingles, "shingle long, name long"), "common-shingles")
    needed = F.expr(f"1 + floor(ceil({percent} * n / 100) / 10)")
    likely = (postings.groupBy("name").count().join(sets, "name").where(F.col("count") >= needed)
              .select("name"))
    postings = stored(postings.join(likely, "name"), "shared-shingles")
    hubs = postings.groupBy("shingle").agg(F.min("name").alias("b"))
    families = components(postings.join(hubs, "shingle").select(F.col("name").alias("a"), "b"))

    # One text for each set that has a family, with the family's part it belongs to.
    members = families.select(F.col("node").alias("name"), F.col("component").alias("family")).join(sets, "name")
    cuts = members.groupBy("family").agg(F.ceil(F.sum("n") / part_shingles).cast("int").alias("parts"))
    members = members.join(cuts, "family").withColumn("cut", F.pmod(F.xxhash64("name"), "parts"))

    def full_sets(batches):
        for b in slices(batches):
            found = [s for _, s in _sets(iter([b]), width)]
            yield pa.record_batch([*(b.column(c) for c in ("name", "family", "parts", "cut")),
                                   pa.array([s.tobytes() for s in found], pa.binary())],
                                  names=["name", "family", "parts", "cut", "shingles"])

    members = sent_if_small(stored(members.withColumnRenamed("doc_id", "of"), "family-members"))
    members = stored(docs.join(members, F.col("doc_id") == F.col("of")).dropDuplicates(["name"])
                     .select("doc_id", "text", "name", "family", "parts", F.col("cut").cast("int").alias("cut"))
                     .mapInArrow(full_sets, "name long, family long, parts int, cut int, shingles binary"),
                     "family-sets")
    part = F.struct("family", "cut", F.col("cut").alias("other"))
    links = stored(_part_links(members.select(part.alias("part"), "name", F.col("name").alias("label"), "shingles"),
                               percent), "links")
    large = members.where("parts > 1")
    if not large.isEmpty():
        links = _across_parts(large, links, percent)
    found = components(links)
    component = (sets.select("name", "doc_id").join(found, F.col("name") == F.col("node"), "left")
                 .withColumn("component", F.coalesce("component", "name")))
    least = component.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    component = component.join(least, "component").select("name", "component_id")
    return (listed.select("doc_id", "name", "n_shingles").join(component, "name", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _across_parts(large: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Add the links between the parts of families that are too large for one task."""
    def labelled() -> DataFrame:
        found = components(links)
        return (large.join(found, large["name"] == found["node"], "left")
                .withColumn("label", F.coalesce("component", "name")))

    # One set for each component and family: where these are similar, whole components meet.
    heads = labelled().where("label = name").withColumn("part", F.struct(
        "family", F.pmod(F.xxhash64("name", F.lit(1)), "parts").cast("int").alias("cut"), F.lit(-1).alias("other")))
    links = stored(links.unionByName(_part_links(heads.select("part", "name", "label", "shingles"), percent)), "links")
    rest = labelled()
    split = rest.groupBy("family").agg(F.min("label").alias("lo"), F.max("label").alias("hi")).where("lo < hi")
    pair = F.explode(F.expr("sequence(0, parts - 1)"))
    rest = (rest.join(split.select("family"), "family").withColumn("other", pair).where("other <> cut")
            .withColumn("part", F.struct("family", F.least("cut", "other").alias("cut"),
                                         F.greatest("cut", "other").alias("other"))))
    return stored(links.unionByName(_part_links(rest.select("part", "name", "label", "shingles"), percent)), "links")


def near_duplicates(spark, base_dir: str) -> DataFrame:
    """Groups of similar texts among all documents of ``base_dir``."""
    return similar_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))
