"""Per-key stateful processors for ``transformWithStateInPandas``.

Each processor keeps one small value per key in the state store (RocksDB),
reads and writes it once per key and micro-batch, and works on all rows of a
micro-batch at once, vectorised with pandas and numpy. Processors for keys
with many distinct values (words, users, accounts) are grouped by a shard of
the key rather than the key itself: the per-group overhead of the operator
is then paid per shard, while the state stays per key in a map. The shuffle into the operator does not keep arrival order, so every
processor first sorts its rows by their order columns; streaming output then
equals the batch replay as long as micro-batches arrive in order.
"""

from __future__ import annotations

import sys
from typing import Any, Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import types as T
from pyspark import cloudpickle
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

# Ship these classes to the Python workers by value, so executors need only
# pandas, numpy and pyspark, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _concat(rows: Iterator[pd.DataFrame]) -> pd.DataFrame:
    parts = list(rows)
    return parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True)


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the runs of equal values in sorted ``keys``."""
    if len(keys) == 0:
        return np.array([], dtype=np.int64), np.array([], dtype=np.int64)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    return starts, np.r_[starts[1:], len(keys)]


class LiveTable(StatefulProcessor):
    """The live value of every key of a table log, for a shard of keys; tells each record what stood before it.

    Input ``seq, key, value, update``. A record with ``update`` sets its key's
    value, a null deletes the key; any other record only looks it up. Output is
    every input row with ``before``, the key's live value when the record came
    (null if there was none). State: one value per live key.
    """

    OUTPUT = "seq long, key string, value string, update boolean, before string"

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.live = handle.getMapState("live", T.StructType([T.StructField("key", T.StringType())]),
                                       T.StructType([T.StructField("value", T.StringType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        df = _concat(rows).sort_values(["key", "seq"], kind="stable")
        keys, values = df["key"].to_numpy(dtype=object), df["value"].to_numpy(dtype=object)
        update = df["update"].to_numpy(dtype=bool)
        # The row of the latest update up to each row, or -1.
        latest = np.maximum.accumulate(np.where(update, np.arange(len(df)), -1)) if len(df) else np.zeros(0, int)
        previous = np.append(-1, latest[:-1])
        before = values[previous]
        for s, e in zip(*_runs(keys)):
            k = (keys[s],)
            inherited = previous[s:e] < s
            held = self.live.getValue(k)
            before[s:e][inherited] = None if held is None else held[0]
            if latest[e - 1] >= s:
                value = values[latest[e - 1]]
                if value is not None:
                    self.live.updateValue(k, (value,))
                elif held is not None:
                    self.live.removeKey(k)
        yield pd.DataFrame({"seq": df["seq"].to_numpy(), "key": keys, "value": values, "update": update, "before": before})

    def close(self) -> None:
        pass


class Fold(StatefulProcessor):
    """A caller's fold over the records of each key, for a shard of keys; see ``keyspan.streaming.folds``.

    Records become Python objects, and results are returned, ``ROWS_AT_ONCE`` at a
    time, however many a key has. State: one accumulator per key.
    """

    ROWS_AT_ONCE = 10_000

    def __init__(self, key: str, order: list[str], init: Callable[[], Any], step: Callable[[Any, dict], Any],
                 result_type: T.DataType, emit_every: bool):
        self.key, self.order, self.first, self.step = key, order, init, step
        self.result_type, self.emit_every = result_type, emit_every
        self.fields = result_type.names if isinstance(result_type, T.StructType) else None

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.acc = handle.getMapState("acc", T.StructType([T.StructField("key", T.StringType())]),
                                      T.StructType([T.StructField("acc", self.result_type)]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        df = _concat(rows).sort_values([self.key, *self.order], kind="stable")
        keys = df[self.key].to_numpy(dtype=object)
        starts, ends = _runs(keys)
        first, last = np.zeros(len(df), bool), np.zeros(len(df), bool)
        first[starts], last[ends - 1] = True, True
        acc = None
        for at in range(0, len(df), self.ROWS_AT_ONCE):
            part = df.iloc[at:at + self.ROWS_AT_ONCE]
            results: list[Any] = []
            for i, record in enumerate(part.to_dict("records"), at):
                if first[i]:
                    acc = self._held(keys[i])
                acc = self.step(acc, record)
                results.append(acc)
                if last[i]:
                    self.acc.updateValue((keys[i],), (acc if self.fields is None else tuple(acc[f] for f in self.fields),))
            part = part.assign(acc=pd.Series(results, index=part.index, dtype=object))
            yield part if self.emit_every else part[last[at:at + self.ROWS_AT_ONCE]]

    def _held(self, key: str) -> Any:
        held = self.acc.getValue((key,))
        if held is None:
            return self.first()
        return held[0] if self.fields is None else dict(zip(self.fields, held[0]))

    def close(self) -> None:
        pass


class UserColour(StatefulProcessor):
    """Users' current colours, for a shard of users; emits signed deltas
    ``seq, weight, colour``.

    A vote first retracts the old colour (-1), then adds the new one (+1); a
    vote for the current colour emits nothing unless ``emit_unchanged``.
    """

    OUTPUT = "seq long, weight int, colour string"

    def __init__(self, emit_unchanged: bool = False):
        self.emit_unchanged = emit_unchanged

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.colour = handle.getMapState("colour", T.StructType([T.StructField("user", T.StringType())]),
                                         T.StructType([T.StructField("colour", T.StringType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        df = _concat(rows).sort_values(["user", "seq"], kind="stable")
        users = df["user"].to_numpy(dtype=object)
        colours = df["colour"].to_numpy(dtype=object)
        before = np.empty(len(colours), dtype=object)
        if len(colours):
            before[1:] = colours[:-1]
        for s, e in zip(*_runs(users)):
            k = (users[s],)
            prev = self.colour.getValue(k)
            before[s] = prev[0] if prev is not None else None
            self.colour.updateValue(k, (str(colours[e - 1]),))
        has_old = np.array([b is not None for b in before], dtype=bool)
        changed = ~has_old | (before != colours) | self.emit_unchanged
        seqs = df["seq"].to_numpy()
        retract = changed & has_old
        out = pd.concat([
            pd.DataFrame({"seq": seqs[retract], "weight": np.full(retract.sum(), -1, dtype=np.int32),
                          "colour": before[retract]}),
            pd.DataFrame({"seq": seqs[changed], "weight": np.full(changed.sum(), 1, dtype=np.int32),
                          "colour": colours[changed]}),
        ], ignore_index=True)
        yield out

    def close(self) -> None:
        pass


class MemberSpend(StatefulProcessor):
    """What each member bought since joining, for a shard of users; arrival order does not matter.

    Input ``seq, key, value, update, cents``, each ``seq`` once: profile records
    (``update``; a null ``value`` ends the membership) and priced purchases. Output
    is one row per user of the micro-batch, with a null ``since_seq`` if the user
    is no member. State per user: the last deletion, the positions of the profile
    records since, the newest profile and the totals; beside it, one part per
    micro-batch with the user's purchases since that deletion. The parts are read
    again only when the start of a membership moves.
    """

    OUTPUT = "key string, since_seq long, profile string, purchases long, spent_cents long"

    def init(self, handle: StatefulProcessorHandle) -> None:
        key, whole, packed = T.StructField("key", T.StringType()), T.LongType(), T.BinaryType()
        self.users = handle.getMapState("users", T.StructType([key]), T.StructType(
            [T.StructField("profile", T.StringType()), T.StructField("profiles", packed)]
            + [T.StructField(n, whole) for n in ("deleted", "purchases", "cents", "first_part", "next_part")]))
        self.parts = handle.getMapState("parts", T.StructType([key, T.StructField("part", whole)]),
                                        T.StructType([T.StructField("bought", packed)]))

    def _recount(self, user: str, first: int, end: int, deleted: int, since: int) -> tuple[int, int, int]:
        """Purchases and cents after ``since`` in the stored parts, and the first part still needed."""
        n, cents, needed = 0, 0, end
        for part in range(first, end):
            stored = self.parts.getValue((user, part))
            if stored is None:
                continue
            bought = np.frombuffer(stored[0], np.int64).reshape(2, -1)
            left = bought[:, bought[0] > deleted]
            if left.shape[1] == 0:
                self.parts.removeKey((user, part))
                continue
            if left.shape != bought.shape:
                self.parts.updateValue((user, part), (left.tobytes(),))
            needed = min(needed, part)
            counted = left[1, left[0] > since]
            n, cents = n + len(counted), cents + int(counted.sum())
        return n, cents, needed

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        df = _concat(rows).sort_values(["key", "seq"], kind="stable")
        keys, values = df["key"].to_numpy(dtype=object), df["value"].to_numpy(dtype=object)
        seqs, cents, update = df["seq"].to_numpy(np.int64), df["cents"].to_numpy(np.int64), df["update"].to_numpy(bool)
        has = df["value"].notna().to_numpy()
        never, out = np.iinfo(np.int64).max, []
        for s, e in zip(*_runs(keys)):
            user, at = keys[s], slice(s, e)
            profile, packed, deleted, n, spent, first, end = self.users.getValue((user,)) or (None, b"", -never, 0, 0, 0, 0)
            profiles = np.frombuffer(packed, np.int64)
            before = (deleted, profiles.min(initial=never))
            deleted = int(seqs[at][update[at] & ~has[at]].max(initial=deleted))
            added = np.flatnonzero(update[at] & has[at]) + s
            if len(added) and seqs[added[-1]] > profiles.max(initial=-never):
                profile = values[added[-1]]
            profiles = np.r_[profiles, seqs[added]]
            profiles = profiles[profiles > deleted]
            since = int(profiles.min(initial=never))
            if (deleted, since) != before:
                n, spent, first = self._recount(user, first, end, deleted, since)
            new = ~update[at] & (seqs[at] > deleted)
            if new.any():
                bought = np.stack([seqs[at][new], cents[at][new]])
                self.parts.updateValue((user, end), (bought.tobytes(),))
                end += 1
                counted = bought[1, bought[0] > since]
                n, spent = n + len(counted), spent + int(counted.sum())
            profile = profile if len(profiles) else None
            self.users.updateValue((user,), (profile, profiles.tobytes(), deleted, n, spent, first, end))
            out.append((user, since if len(profiles) else None, profile, n, spent))
        found = pd.DataFrame(out, columns=["key", "since_seq", "profile", "purchases", "spent_cents"], dtype=object)
        yield found.astype({"since_seq": "Int64", "purchases": "int64", "spent_cents": "int64"})

    def close(self) -> None:
        pass
