"""Best-fit packing of pieces into sequences of a fixed capacity.

How pieces are combined depends only on how many there are of each length, and
lengths are bounded by the capacity.  The plan is therefore made from a small
histogram, for whole runs of equal combinations at once, while the rows are
numbered within their length and find their place in the plan by that number.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.storage import number_rows

Group = tuple[tuple[int, ...], int]


def exact_fill(left: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that sum to ``gap``, the longest first."""
    if left[gap]:
        return (gap,)
    pair = exact_pair(left, gap)
    if pair:
        return pair
    for longest in np.flatnonzero(left[: gap - 1])[::-1]:
        if 3 * longest < gap:
            break
        left[longest] -= 1
        pair = exact_pair(left, gap - longest)
        left[longest] += 1
        if pair:
            return (int(longest), *pair)
    return None


def exact_pair(left: np.ndarray, total: int) -> tuple[int, int] | None:
    """Two available lengths that sum to ``total``: the most uneven such pair."""
    short = np.arange(1, total // 2 + 1)
    long = total - short
    found = np.flatnonzero((left[short] > 0) & (left[long] > (short == long)))
    return (int(long[found[0]]), int(short[found[0]])) if len(found) else None


def best_fit(left: np.ndarray, capacity: int) -> list[Group]:
    """Place the remaining lengths, longest first, each where it leaves the least room."""
    open_groups: dict[int, list[Group]] = defaultdict(list)
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        for gap in range(length, capacity):
            waiting, rest = open_groups.pop(gap, []), []
            for lengths, times in waiting:
                fits = gap // length
                used = min(times, count // fits)
                if used:
                    open_groups[gap - fits * length].append((lengths + (length,) * fits, used))
                    count -= used * fits
                    times -= used
                if times and 0 < count < fits:
                    open_groups[gap - count * length].append((lengths + (length,) * count, 1))
                    count, times = 0, times - 1
                if times:
                    rest.append((lengths, times))
            open_groups[gap] += rest
            if not count:
                break
        fits = capacity // length
        if count >= fits:
            open_groups[capacity - fits * length].append(((length,) * fits, count // fits))
        if count % fits:
            open_groups[capacity - count % fits * length].append(((length,) * (count % fits), 1))
    return [group for groups in open_groups.values() for group in groups]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Group]:
    """Combinations of lengths, each with the number of sequences made that way.

    Starting from the longest pieces, gaps are filled exactly with one to three
    further pieces as long as the lengths last; what no combination completes
    goes to the best fit.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        left[length] = count
    groups: list[Group] = [((capacity,), int(left[capacity]))] if left[capacity] else []
    left[capacity] = 0
    for length in range(capacity - 1, 0, -1):
        while left[length]:
            left[length] -= 1
            fill = exact_fill(left, capacity - length)
            left[length] += 1
            if fill is None:
                break
            lengths = (length, *fill)
            times = min(int(left[n]) // k for n, k in Counter(lengths).items())
            for n in lengths:
                left[n] -= times
            groups.append((lengths, times))
    return groups + best_fit(left, capacity)


def places(groups: list[Group]) -> list[tuple[int, int, int, int, int]]:
    """``(length, first, last, sequence, offset)``: where pieces numbered first to last go."""
    used: Counter[int] = Counter()
    rows, sequence = [], 0
    for lengths, times in groups:
        offset = 0
        for length in lengths:
            rows.append((length, used[length], used[length] + times - 1, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return rows


def pack(pieces: DataFrame, order: list[str], capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Each sequence holds at most ``capacity`` tokens, without gaps from offset 0
    on.  ``order`` names columns that tell pieces apart; rows that agree in them
    are still placed one by one.  ``pieces`` is read more than once, so pass a
    kept table.  An empty table gives an empty result; a length outside the
    range raises an error.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    if any(length is None or not 0 < length <= capacity for length in counts):
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    plan = pieces.sparkSession.createDataFrame(
        places(plan_sequences(counts, capacity)),
        "length long, _first long, _last long, _sequence long, offset long",
    )
    numbered = number_rows(pieces, order, ["length"], sum(counts.values()), "_number")
    # The plan's size depends on the capacity only, so it is safe to broadcast.
    placed = numbered.join(F.broadcast(plan), "length").where(F.col("_number").between(F.col("_first"), F.col("_last")))
    sequence = (F.col("_sequence") + F.col("_number") - F.col("_first")).alias("sequence_id")
    return placed.select(*pieces.columns, sequence, "offset")
