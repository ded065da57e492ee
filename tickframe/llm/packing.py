"""Packing documents into as few fixed-capacity token sequences as possible.

Which documents share a sequence depends only on their lengths, so the
packing is planned on the histogram of lengths, which has at most one entry
per length however many documents there are. The plan is found by bin
completion: take the largest length left, list the undominated ways to fill
the room beside it, apply the tightest to as many sequences as the counts
allow, and backtrack while the waste bound leaves room for a better plan. The
first descent is the best-fit packing and serves as the incumbent. If the best
plan found is still above the lower bound, exchanges between sequences bring
their free room together until whole sequences become empty. Documents are
then placed by their rank among those of equal length.
"""

from __future__ import annotations

import logging
import random
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import chain, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.byte_tokens import load_tokenizer
from tickframe.llm.tables import materialise, rank_within

Plan = list[tuple[tuple[int, ...], int]]
_LOG = logging.getLogger(__name__)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_token: int = 0, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens: ``(id, piece, start, length, ids_crc32)``.

    Every document ends with ``end_token``. Only longer documents are cut,
    the first piece taking what does not fill a whole one.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load_tokenizer(tokenizer_path)
        end = np.array([end_token], "<u4").tobytes()
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                ids = tokenizer.encode(text or "") + end
                n = len(ids) // 4
                bounds = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows += [(key, i, a, b - a, zlib.crc32(ids[4 * a : 4 * b])) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInPandas(cut, f"id {id_type}, piece int, start long, length long, ids_crc32 long"))


def least_bins(counts: np.ndarray) -> int:
    """A lower bound on the bins that ``counts[length]`` items need, with ``len(counts) - 1`` room in each.

    For every ``small``: items too large to share a bin with one of size
    ``small`` or more stand alone, those above half the room cannot share with each other, and
    the rest must fit beside them.
    """
    room = len(counts) - 1
    sizes = np.arange(room + 1)
    number, volume = np.cumsum(counts), np.cumsum(counts * sizes)
    half = room // 2
    small = np.arange(1, half + 1)
    alone = number[room] - number[room - small]
    large = number[room - small] - number[half]
    beside = large * room - (volume[room - small] - volume[half])
    rest = volume[half] - volume[small - 1]
    return int(max((alone + large + np.maximum(0, -(-(rest - beside) // room))).max(initial=0), -(-volume[room] // room)))


def _exact(counts: np.ndarray, room: int) -> list[tuple[int, ...]]:
    """One item that fills ``room``, or else all pairs that do, the most uneven first."""
    if counts[room]:
        return [(room,)]
    large = np.flatnonzero(counts[(room + 1) // 2 : room]) + (room + 1) // 2
    small = room - large
    return [(a, room - a) for a in large[counts[small] > (large == small)][::-1].tolist()]


def best_fit(counts: np.ndarray, room: int) -> tuple[int, ...]:
    """Fill ``room`` with the largest item that fits, again and again, until one or two items fill it exactly."""
    counts, filling = counts.copy(), ()
    while room > 0:
        if exact := _exact(counts, room):
            return filling + exact[0]
        fitting = np.flatnonzero(counts[:room])
        if not len(fitting):
            break
        filling += (int(fitting[-1]),)
        counts[fitting[-1]] -= 1
        room -= filling[-1]
    return filling


def _maximal(counts: np.ndarray, room: int) -> Iterator[tuple[int, ...] | None]:
    """All fillings of ``room`` that leave no space for another item, large items first; None for each try that does."""
    lengths = np.flatnonzero(counts[: room + 1])[::-1].tolist()
    left, chosen, at = [int(counts[x]) for x in lengths], [], 0
    while True:
        while at < len(lengths) and (not left[at] or lengths[at] > room):
            at += 1
        if at < len(lengths):
            chosen.append(at)
            left[at] -= 1
            room -= lengths[at]
            continue
        smallest = next((x for x, n in zip(reversed(lengths), reversed(left)) if n), room + 1)
        yield tuple(lengths[i] for i in chosen) if smallest > room else None
        if not chosen:
            return
        at = chosen.pop()
        left[at] += 1
        room += lengths[at]
        at += 1


def fillings(counts: np.ndarray, room: int, width: int) -> Iterator[tuple[int, ...] | None]:
    """The undominated fillings of ``room`` from the lengths that are left, the most promising first.

    One item that fills the room exactly dominates every other filling. Pairs
    that do come first. Then each of the largest items that fit, with each of
    the largest beside it, is completed by best fit, and the tightest of these
    follow. All others come last, with None where a try gave no new one.
    """
    if room <= 0 or not counts[: room + 1].any():
        yield ()
        return
    exact = _exact(counts, room)
    yield from exact
    if counts[room]:
        return
    found = []
    for largest in np.flatnonzero(counts[:room])[::-1][: 4 * width].tolist():
        left = counts.copy()
        left[largest] -= 1
        rest = room - largest
        found.append((largest, *best_fit(left, rest)))
        for second in np.flatnonzero(left[:rest])[::-1][1 : 2 * width].tolist() if sum(found[-1]) < room else []:
            without = left.copy()
            without[second] -= 1
            found.append((largest, second, *best_fit(without, rest - second)))
    seen = {tuple(sorted(f)) for f in exact}
    for filling in chain(sorted(set(found), key=lambda f: (room - sum(f), len(f))), _maximal(counts, room)):
        known = filling is None or tuple(sorted(filling)) in seen
        if not known:
            seen.add(tuple(sorted(filling)))
        yield None if known else filling


class _Exchanges:
    """A plan whose bins exchange items, so that free room gathers in few of them."""

    def __init__(self, plan: Plan, capacity: int) -> None:
        self.capacity, self.bins = capacity, 0
        self.times: Counter[tuple[int, ...]] = Counter()
        self.loose: dict[tuple[int, ...], int] = {}  # free room by content
        self.full: dict[int, dict[tuple[int, ...], None]] = defaultdict(dict)  # full contents by item
        for content, n in plan:
            self._add(content, n)

    def _add(self, content: tuple[int, ...] | list[int], n: int) -> None:
        content = tuple(sorted(content))
        if not content:
            return
        self.bins += n
        self.times[content] += n
        room = self.capacity - sum(content)
        if not self.times[content]:
            del self.times[content]
            self.loose.pop(content, None)
            for x in content:
                self.full[x].pop(content, None)
        elif room:
            self.loose[content] = room
        else:
            for x in content:
                self.full[x][content] = None

    def exchange(self, a: tuple[int, ...], x: int, b: tuple[int, ...], y: int) -> None:
        """Give every ``a`` item ``y`` of a ``b`` for its item ``x``, or for nothing if ``x`` is 0."""
        n = self.times[a] // 2 if a == b else min(self.times[a], self.times[b])
        for content, given, taken in ((a, x, y), (b, y, x)):
            rest = list(content)
            if given:
                rest.remove(given)
            self._add(content, -n)
            self._add(rest + [taken] if taken else rest, n)

    def gathering(self, b: tuple[int, ...]) -> tuple | None:
        """The exchange that moves the most free room to ``b`` from a bin that is fuller afterwards than ``b`` was."""
        best, room = None, self.loose[b]
        for a, free in self.loose.items():
            if a == b and self.times[a] < 2:
                continue
            for x in (0, *a):
                for y in b:
                    moved = y - x
                    gain = moved * (moved + room - free)
                    if 0 < moved <= free and gain > 0 and (best is None or gain > best[0]):
                        best = (gain, a, x, b, y)
        return best and best[1:]


def gather_room(plan: Plan, capacity: int, goal: int, max_moves: int = 10_000) -> Plan:
    """``plan`` with as many bins or fewer, after up to ``max_moves`` exchanges of items between its bins.

    Free room is moved to the emptiest bin, or else to any other. Where no
    exchange gathers more of it, a bin swaps its room with a full one, which
    opens new ways. Ends at ``goal`` bins.
    """
    state, rng = _Exchanges(plan, capacity), random.Random(0)
    for _ in range(max_moves):
        if state.bins <= goal or not state.loose:
            break
        emptiest = max(state.loose, key=lambda c: (state.loose[c], c))
        if found := state.gathering(emptiest) or state.gathering(rng.choice(list(state.loose))):
            state.exchange(*found)
            continue
        others = [c for c in state.loose if c != emptiest]
        if not others:
            break
        a = rng.choice(others)
        if ways := [(x, x + state.loose[a]) for x in a if state.full.get(x + state.loose[a])]:
            x, y = rng.choice(ways)
            state.exchange(a, x, rng.choice(list(state.full[y])), y)
    return list(state.times.items())


@dataclass
class _Partial:
    """A plan for some of the items, and the ways to go on that have not been tried."""

    counts: np.ndarray
    bins: int
    plan: tuple | None  # a linked list, so that branches share their beginnings
    least: int  # bins that any completion needs
    depth: int
    misses: int  # how often the plan departs from the most promising filling
    ways: Iterator[tuple[int, ...] | None]
    largest: int
    limit: int  # ways to try before others get their turn
    tried: int = 0


def plan_bins(lengths: dict[int, int], capacity: int, width: int = 2, max_steps: int = 2_000) -> Plan:
    """Bin contents and how many bins get each, for ``lengths[length]`` items of each length.

    After the first packing, up to ``max_steps`` steps try ``width`` fillings
    at each point, the last points first. As many steps again try the other
    fillings, plans with the fewest departures from the most promising ones
    and the earliest points first. The search ends sooner when the lower bound
    is reached or nothing is left that could beat the incumbent. ``gather_room``
    then improves a plan that the search could not prove best. A packing above
    the lower bound is logged: it may use more bins than needed.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in lengths.items():
        counts[length] = n
    goal, best, best_bins = least_bins(counts), None, None
    sizes, serial = np.arange(capacity + 1), count()
    stack: list[_Partial] = []
    later: list[tuple[int, int, int, _Partial]] = []
    steps, wide = 0, False

    def enter(counts: np.ndarray, bins: int, plan: tuple | None, depth: int, misses: int) -> None:
        nonlocal best, best_bins
        left = np.flatnonzero(counts)
        least = bins + -(-int(counts @ sizes) // capacity)
        if best_bins is not None and least >= best_bins:
            return
        if not len(left):
            best, best_bins = plan, bins
            return
        largest = int(left[-1])
        others = counts.copy()
        others[largest] -= 1
        stack.append(_Partial(counts, bins, plan, least, depth, misses, fillings(others, capacity - largest, width), largest, 1 if wide else width))

    enter(counts, 0, None, 0, 0)
    while (stack or later) and best_bins != goal and steps < 2 * max_steps:
        if not wide and (not stack or steps >= max_steps):
            wide = True
            for partial in stack:
                partial.limit = partial.tried
        if not stack:
            stack.append(heappop(later)[-1])
            stack[-1].limit += 1
        partial = stack[-1]
        if best_bins is not None and partial.least >= best_bins:
            stack.pop()
            continue
        if partial.tried >= partial.limit:
            stack.pop()
            heappush(later, (partial.misses + partial.tried, partial.depth, next(serial), partial))
            continue
        way = next(partial.ways, False)
        if way is False:
            stack.pop()
            continue
        steps += best_bins is not None
        if way is None:
            continue
        content = (partial.largest, *way)
        times = min(int(partial.counts[x]) // n for x, n in Counter(content).items())
        after = partial.counts.copy()
        for x in content:
            after[x] -= times
        partial.tried += 1
        enter(after, partial.bins + times, (content, times, partial.plan), partial.depth + 1, partial.misses + partial.tried - 1)
    out: Plan = []
    while best:
        content, times, best = best
        out.append((content, times))
    out.reverse()
    if best_bins > goal and (stack or later):
        out = gather_room(out, capacity, goal)
    if (used := sum(times for _, times in out)) > goal:
        _LOG.warning("The packing found uses %d sequences; the lower bound is %d.", used, goal)
    return out


def pack(pieces: DataFrame, capacity: int = 2048, id_column: str = "id") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: which sequence holds each piece, and where.

    Needs ``length`` (1 to ``capacity``) and ``piece``; repeated rows are
    packed one by one. An empty table gives an empty result.
    """
    ranked = rank_within(pieces, ["length"], [id_column, "piece"], "_rank")
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # at most `capacity` rows
    segments, used, first_bin = [], Counter(), 0
    for content, times in plan_bins(histogram, capacity):
        for i, length in enumerate(content):
            segments.append((length, used[length], first_bin, sum(content[:i])))
            used[length] += times
        first_bin += times
    table = np.array(sorted(segments), np.int64).reshape(-1, 4)  # a few rows for each length

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key = np.uint64(2**48)
        at = np.searchsorted(table[:, 0].astype(np.uint64) * key + table[:, 1].astype(np.uint64),
                             length.to_numpy(np.uint64) * key + rank.to_numpy(np.uint64), "right") - 1
        return pd.DataFrame({"sequence_id": table[at, 2] + rank.to_numpy() - table[at, 1], "offset": table[at, 3]})

    return ranked.withColumn("_place", place("length", "_rank")).select(*pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """All documents packed: ``(id, piece, start, length, ids_crc32, sequence_id, offset)``, one row per piece.

    A null text is an empty document, one end token long. Other columns of
    ``docs`` are ignored.
    """
    pieces = materialise(token_pieces(docs, tokenizer_path, capacity, id_column=id_column, text_column=text_column), "pieces")
    return pack(pieces, capacity).withColumnRenamed("id", id_column)
