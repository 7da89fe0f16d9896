"""Packing tokenized documents into sequences of a fixed length by exact complements.

How many pieces there are of each length decides the packing, and there are only as many
lengths as a sequence has places. So the pieces are counted by length, the plan is made
from those counts on the driver, whatever the number of documents, and each piece finds
its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.shared import stored
from starmart.llm.tokens import ByteBPE

Plan = list[tuple[tuple[int, ...], int]]


class _Stock:
    """How many pieces there are of each length, with an index of the pairs that add up to each sum."""

    def __init__(self, counts: dict[int, int], capacity: int) -> None:
        self.left = np.zeros(capacity + 1, dtype=np.int64)
        for length, n in counts.items():
            self.left[length] = n
        lengths = np.flatnonzero(self.left)
        longer, shorter = np.meshgrid(lengths, lengths, indexing="ij")
        chosen = (longer >= shorter) & (longer + shorter <= capacity)
        total, longer = (longer + shorter)[chosen], longer[chosen]
        order = np.lexsort((longer, total))
        self.pairs = np.split(longer[order], np.searchsorted(total[order], np.arange(1, capacity + 1)))

    def pair(self, stock: np.ndarray, total: int, most: int) -> tuple[int, int] | None:
        """Two lengths in stock, neither over `most`, that add up to `total`; the longer is as long as can be."""
        a = self.pairs[total]
        fits = a[(a <= most) & (stock[a] > 0) & (stock[total - a] > (2 * a == total))]
        return (int(fits[-1]), total - int(fits[-1])) if fits.size else None

    def complement(self, stock: np.ndarray, gap: int) -> tuple[int, ...] | None:
        """One, two or three lengths in stock that fill `gap` exactly; a triple is a length and an indexed pair."""
        if stock[gap]:
            return (gap,)
        if found := self.pair(stock, gap, gap):
            return found
        for a in np.flatnonzero(stock[:gap])[::-1].tolist():
            if a * 3 < gap:
                break
            stock[a] -= 1
            rest = self.pair(stock, gap - a, a)
            stock[a] += 1
            if rest:
                return (a, *rest)
        return None


def exact_complements(counts: dict[int, int], capacity: int) -> Plan:
    """From the longest length down, pieces that fill a sequence exactly, up to four together, as often
    as the stock allows; what is left of the length is packed best fit, until a complement closes the
    gap or nothing fits. Lengths over half a sequence come first, so they have the choice."""
    index = _Stock(counts, capacity)
    left = index.left

    def filled(longest: int, exactly: bool) -> list[int] | None:
        stock = left.copy()
        stock[longest] -= 1
        lengths, gap = [longest], capacity - longest
        while gap:
            if rest := index.complement(stock, gap):
                return [*lengths, *rest]
            fits = np.flatnonzero(stock[: gap + 1])
            if exactly:
                return None
            if not fits.size:
                break
            lengths.append(int(fits[-1]))
            stock[fits[-1]] -= 1
            gap -= int(fits[-1])
        return lengths

    plan: Plan = []
    for lengths in (range(capacity, capacity // 2, -1), range(capacity // 2, 0, -1)):
        for exactly in (True, False):
            for longest in lengths:
                while left[longest] and (found := filled(longest, exactly)):
                    uses = Counter(found)
                    times = min(int(left[x]) // n for x, n in uses.items())
                    for x, n in uses.items():
                        left[x] -= n * times
                    plan.append((tuple(sorted(found, reverse=True)), times))
    return plan


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """From the longest length down, each piece goes where it leaves the smallest gap."""
    open_: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in range(capacity)] + [[((), sum(counts.values()))]]
    for length in sorted(counts, reverse=True):
        n, gap = counts[length], length
        while n:
            while not open_[gap]:
                gap += 1
            lengths, times = open_[gap].pop()
            # A sequence takes pieces of this length until no further one fits.
            each = min(gap // length, n)
            taken = min(n // each, times)
            if times > taken:
                open_[gap].append((lengths, times - taken))
            open_[gap - each * length].append((lengths + (length,) * each, taken))
            n -= taken * each
            gap = length
    return [sequence for sequences in open_ for sequence in sequences if sequence[0]]


def plan_sequences(counts: dict[int, int], capacity: int) -> Plan:
    """(lengths in one sequence, number of such sequences) that use up `counts`, by exact complements,
    unless plain best fit needs fewer sequences."""
    plans = exact_complements(counts, capacity), best_fit(counts, capacity)
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def token_pieces(
    docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pieces of at most `capacity` ids: doc_id, piece, start, length, ids_crc32, and the
    task and rank that number the pieces of one length.

    `vocabulary` is the text of a vocabulary file. Every document ends with `end_id`; null
    text is empty. Only documents over `capacity` are cut, and only their first piece may
    be shorter than it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "rank"]

    def cut(batches):
        encoder, ranks = ByteBPE.load(shared.value), [0] * (capacity + 1)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for at, text in enumerate(batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                stop = (len(ids) // 4 - 1) % capacity + 1
                start = piece = 0
                while start < len(ids) // 4:
                    length = stop - start
                    rows.append((at, piece, start, length, zlib.crc32(ids[4 * start : 4 * stop]), ranks[length]))
                    ranks[length] += 1
                    start, stop, piece = stop, stop + capacity, piece + 1
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
            at, *rest = [pa.array(c, k) for c, k in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(at), *rest], names=names)

    schema = T.StructType(
        [T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType())]
        + [T.StructField(c, T.LongType()) for c in names[2:]]
    )
    pieces = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(cut, schema)
    return pieces.withColumn("task", F.spark_partition_id())


def _places(plan: Plan, capacity: int) -> dict[int, tuple[np.ndarray, ...]]:
    """For each length, in order of rank: first rank of a run, its first sequence, the
    pieces of this length in a sequence, and the offset of the first."""
    runs: dict[int, list[tuple[int, int, int, int]]] = {}
    used, sequence = Counter(), 0
    for lengths, times in plan:
        offset = 0
        for length, n in sorted(Counter(lengths).items(), reverse=True):
            runs.setdefault(length, []).append((used[length], sequence, n, offset))
            used[length] += n * times
            offset += n * length
        sequence += times
    return {length: tuple(np.array(c, dtype=np.int64) for c in zip(*rows)) for length, rows in runs.items()}


def pack(
    docs: DataFrame, vocabulary: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    Sequences hold at most `capacity` ids and have no gaps. Repeated rows are packed as
    often as they come; an empty table gives an empty result; other columns are ignored.
    """
    pieces = stored(token_pieces(docs, vocabulary, capacity, end_id, id_col, text_col), "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_task.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = _places(plan_sequences(counts, capacity), capacity)

    def place(batches):
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            sequence, offset = np.empty_like(length), np.empty_like(length)
            for n in np.unique(length):
                rows = np.flatnonzero(length == n)
                first, start, each, base = places[int(n)]
                run = np.searchsorted(first, rank[rows], side="right") - 1
                within = rank[rows] - first[run]
                sequence[rows] = start[run] + within // each[run]
                offset[rows] = base[run] + within % each[run] * n
            kept = [batch.column(i) for i in range(5)]
            names = [*batch.schema.names[:5], "sequence_id", "offset"]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence), pa.array(offset)], names=names)

    ranked = pieces.join(offsets, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("before")).alias("rank")
    )
    schema = T.StructType([*ranked.schema.fields[:5], T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return ranked.mapInArrow(place, schema)
