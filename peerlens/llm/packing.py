"""Packing token sequences of many documents into few sequences of bounded length.

Lengths are whole numbers up to the capacity, so however many pieces there
are, their histogram has at most ``capacity`` entries.  The plan is made on
that histogram: Martello-Toth dominance first fixes every sequence that is
provably part of some best packing, best-fit decreasing places the rest.
Numbering the pieces of each length then turns the plan into places, in
parallel and without ever gathering the pieces.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from peerlens.llm.tables import stored
from peerlens.llm.texts import pieces, utf8_texts
from peerlens.llm.token_ids import word_ids

#: Id put behind the ids of each document.
END_OF_DOCUMENT = 0


@dataclass(frozen=True)
class Layout:
    """``count`` sequences that all hold the same lengths, as (length, times) from the start."""

    lengths: tuple[tuple[int, int], ...]
    count: int


def plan_layouts(histogram: dict[int, int], capacity: int) -> list[Layout]:
    """Sequences that hold every piece of ``histogram`` (length to number of pieces) exactly once."""
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError("piece lengths must lie between 1 and the capacity")
    left = {length: n for length, n in histogram.items() if n}
    return _dominant(left, capacity) + _best_fit(left, capacity)


def _dominant(left: dict[int, int], capacity: int) -> list[Layout]:
    """Take sequences out of ``left`` that dominate every other one with their largest piece.

    A set dominates another if the other's pieces fit into its own pieces,
    piece by piece; then some best packing contains it.
    """
    fixed = []
    sizes = sorted(left)

    def take(*lengths: int) -> None:
        times = {length: lengths.count(length) for length in lengths}
        count = min(left[length] // n for length, n in times.items())
        fixed.append(Layout(tuple(times.items()), count))
        for length, n in times.items():
            left[length] -= n * count
            if not left[length]:
                del left[length]
                sizes.remove(length)

    for largest in sorted(left, reverse=True):
        while largest in left:
            chosen = _dominating_partners(left, sizes, largest, capacity - largest)
            if chosen is None:
                break
            take(largest, *chosen)
    return fixed


def _dominating_partners(left: dict[int, int], sizes: list[int], largest: int, room: int) -> tuple[int, ...] | None:
    """What to put beside ``largest`` in a dominating sequence; None if none with up to three pieces is known."""
    def available(length: int) -> int:
        return left[length] - (length == largest)

    def fitting(most: int) -> int | None:
        for length in reversed(sizes[:bisect_right(sizes, most)]):
            if available(length):
                return length
        return None

    one = fitting(room)
    if one is None:
        return ()
    if one == room:
        return (one,)
    smallest = [length for length in sizes[:4] for _ in range(min(3, available(length)))][:3]
    if len(smallest) < 2 or sum(smallest[:2]) > room:
        return (one,)  # nothing takes more than one piece beside it
    if len(smallest) == 3 and sum(smallest) <= room:
        return None
    pairs = []
    for i, small in enumerate(sizes):
        if 2 * small > room:
            break
        for large in reversed(sizes[i:bisect_right(sizes, room - small)]):
            if available(large) and available(small) and (large != small or available(small) > 1):
                pairs.append((small + large, large, small))
                break
    total, large, small = max(pairs)
    if one >= total:
        return (one,)
    above = [length for length in sizes[bisect_right(sizes, small):] for _ in range(min(2, available(length)))][:2]
    if large == one and (len(above) < 2 or sum(above) > room):
        return (large, small)  # of any other pair, one piece fits into each of these
    return None


def _best_fit(left: dict[int, int], capacity: int) -> list[Layout]:
    """Place all of ``left``, longest first, each piece where it leaves the least room."""
    open_by_room: dict[int, list[Layout]] = {}
    rooms: list[int] = []
    for length in sorted(left, reverse=True):
        todo = left[length]
        while todo:
            at = bisect_left(rooms, length)
            room = rooms[at] if at < len(rooms) else capacity
            each = room // length
            if at < len(rooms):
                layout = open_by_room[room].pop()
                if not open_by_room[room]:
                    del open_by_room[room], rooms[at]
            else:
                layout = Layout((), -(-todo // each))
            full = min(layout.count, todo // each)
            parts = [(full, each)]
            if full < layout.count:
                rest = todo - full * each
                if rest:
                    parts.append((1, rest))
                parts.append((layout.count - full - bool(rest), 0))
            for count, times in parts:
                if count:
                    now = room - times * length
                    if now not in open_by_room:
                        open_by_room[now] = []
                        insort(rooms, now)
                    open_by_room[now].append(Layout(layout.lengths + ((length, times),) * bool(times), count))
                    todo -= count * times
    left.clear()
    return [layout for layouts in open_by_room.values() for layout in layouts]


@dataclass(frozen=True)
class _Places:
    """Where the n-th piece of each length goes; one entry for each length of each layout."""

    length: np.ndarray
    first: np.ndarray
    sequence: np.ndarray
    width: np.ndarray
    offset: np.ndarray

    @classmethod
    def of(cls, layouts: list[Layout]) -> _Places:
        rows, seen, sequence = [], {}, 0
        for layout in layouts:
            offset = 0
            for length, times in layout.lengths:
                first = seen.get(length, 0)
                rows.append((length, first, sequence, layout.count, offset))
                seen[length] = first + times * layout.count
                offset += times * length
            sequence += layout.count
        return cls(*np.array(sorted(rows), np.int64).reshape(-1, 5).T)

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the pieces with these lengths and numbers within their length."""
        at = np.empty(len(length), np.int64)
        for value in np.unique(length):
            low, high = np.searchsorted(self.length, [value, value + 1])
            own = length == value
            at[own] = low + np.searchsorted(self.first[low:high], number[own], "right") - 1
        turn, place = np.divmod(number - self.first[at], self.width[at])
        return self.sequence[at] + place, self.offset[at] + turn * length


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """The documents' token ids, cut only where a document is longer than ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length``,
    ``ids_crc32``, and ``slice`` and ``number``: the piece is the ``number``-th
    of its length within that slice of the table.  A null or empty text is one
    piece that holds the end id alone.
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64()), ("slice", pa.int32()), ("number", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, seen, part = word_ids(tokenizer), [0] * (capacity + 1), TaskContext.get().partitionId()
        for batch in pieces(batches):
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), utf8_texts(batch["text"]), strict=True):
                ids = table.encode(text) + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    own = ids[start:start + 4 * capacity]
                    length = len(own) // 4
                    rows.append((doc_id, piece, start // 4, length, zlib.crc32(own), part, seen[length]))
                    seen[length] += 1
            yield pa.record_batch([pa.array(values, field.type) for values, field in zip(zip(*rows), schema)], schema=schema)

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long, slice int, number long")


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048) -> DataFrame:
    """Token pieces of all ``docs`` with the sequence and the place in it that each one gets.

    ``docs`` needs ``doc_id`` and ``text``; further columns are ignored.
    Repeated rows are packed as often as they occur, rows without an id too.
    An empty table gives an empty result.  Returns ``doc_id``, ``piece``,
    ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.
    """
    cut = stored(token_pieces(docs, tokenizer, capacity), "token-pieces")
    counts = cut.groupBy("length", "slice").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored(counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "piece-counts")
    histogram = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _Places.of(plan_layouts(histogram, capacity))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            number = (frame.pop("number") + frame.pop("before")).to_numpy()
            frame["sequence_id"], frame["offset"] = places.find(frame["length"].to_numpy(), number)
            yield frame

    numbered = cut.join(counts.drop("n"), ["length", "slice"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "number", "before")
    return numbered.mapInPandas(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")

