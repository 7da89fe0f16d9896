"""Removal of byte strings that stand somewhere earlier in the corpus.

A depth-limited radix sort of suffixes: only their first `length` bytes matter, digits are
taken from the most significant on, and a suffix leaves as soon as no other shares its
digits, so groups that reach the full depth are exactly the repeated windows.

Not every suffix is sorted. Windows whose smallest 32-byte string is the same one form a
run, and one row stands for the run. The first digit is that string, the second the whole
run. Runs seen before are repeats as they are. Only where the string is known but the run
is not, the windows themselves are the last digit. Equal digits are combined before they are
dealt out, and then read in order, so no group of them is held in memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.bags import chunks, mix
from starmart.llm.shared import stored

LENGTH, ANCHOR = 100, 32
_POSITION_BITS = np.uint64(28)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([[np.uint64(1)], np.full(max(n - 1, 0), base, dtype=np.uint64)]))


def _anchor_hashes(body: np.ndarray) -> np.ndarray:
    """Hash of the ANCHOR bytes (a power of two) from every position on."""
    hashes, width = _BYTE[body], 1
    while width < ANCHOR:
        hashes = hashes[:-width] * np.array(pow(_BASE, width, 1 << 64), dtype=np.uint64) + hashes[width:]
        width *= 2
    return mix(hashes)


def window_runs(body: np.ndarray, offsets: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of windows with the same smallest anchor: text, first window, last window, place of
    the anchor (all from the start of the text), hash of the anchor, hash of the run's bytes."""
    none = tuple(np.zeros(0, np.int64) for _ in range(4)) + (np.zeros(0, np.uint64),) * 2
    if len(body) < length:
        return none
    hashes = _anchor_hashes(body)
    order = (hashes >> _POSITION_BITS << _POSITION_BITS) | np.arange(len(hashes), dtype=np.uint64)
    inside, width = length - ANCHOR + 1, 1
    while width * 2 <= inside:
        order = np.minimum(order[:-width], order[width:])
        width *= 2
    if rest := inside - width:
        order = np.minimum(order[:-rest], order[rest:])
    anchor = (order & ((np.uint64(1) << _POSITION_BITS) - np.uint64(1))).astype(np.int64)
    windows = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(offsets[:-1], offsets[1:]) if b - a >= length] or [np.zeros(0, np.int64)])
    if not windows.size:
        return none
    at = anchor[windows]
    breaks = np.flatnonzero((at[1:] != at[:-1]) | (windows[1:] != windows[:-1] + 1)) + 1
    first, last = windows[np.append(0, breaks)], windows[np.append(breaks - 1, len(windows) - 1)]
    place, text = anchor[first], np.searchsorted(offsets, first, side="right") - 1
    sums = np.append(np.uint64(0), np.cumsum(_BYTE[body] * _powers(_BASE, len(body))))
    run = mix((sums[last + length] - sums[first]) * _powers(_INVERSE, len(body))[first] + (last - first).astype(np.uint64))
    start = offsets[text]
    return text, first - start, last - start, place - start, hashes[place], run


RUN = ["anchor", "run", "id", "place", "first", "last"]


def _runs(batches):
    """Rows of RUN. Within a chunk only the earliest of equal runs keeps its digits; the others are
    known repeats, and their digits are null."""
    for batch in batches:
        for row, body, offsets in chunks(batch.column(1)):
            text, first, last, place, anchor, run = window_runs(body, offsets)
            ids = batch.column(0).slice(row, len(offsets) - 1)
            rank = np.empty(len(ids), dtype=np.int64)
            rank[np.argsort(ids.to_numpy(zero_copy_only=False), kind="stable")] = np.arange(len(ids))
            order = np.lexsort((place, rank[text], run, anchor))
            again = np.zeros(len(text), dtype=bool)
            if len(order) > 1:
                a, b = order[:-1], order[1:]
                again[b] = (anchor[a] == anchor[b]) & (run[a] == run[b])
            digits = [pa.array(x.view(np.int64), mask=again) for x in (anchor, run)]
            yield pa.RecordBatch.from_arrays(
                [*digits, ids.take(pa.array(text)), *(pa.array(x.astype(np.int32)) for x in (place, first, last))], names=RUN
            )


def _sorted_runs(batches):
    """From rows of RUN in order: windows of repeated runs (anchor null) and runs to look into.

    Only the first row of the latest run is kept from batch to batch."""
    held, told = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        old = held is not None
        rows = pa.Table.from_batches([*(held.to_batches() if old else []), batch]).combine_chunks()
        known = rows["anchor"].combine_chunks().is_null().to_numpy(zero_copy_only=False)
        anchor, run = (rows[c].combine_chunks().fill_null(0).to_numpy() for c in ("anchor", "run"))
        ids, place = rows["id"].to_numpy(), rows["place"].to_numpy()
        same_anchor = np.append(False, (anchor[1:] == anchor[:-1]) & ~known[1:] & ~known[:-1])
        same_run = same_anchor & np.append(False, run[1:] == run[:-1])
        starts = np.flatnonzero(~same_run)
        leader = starts[np.cumsum(~same_run) - 1]
        repeat = known | (same_run & ((ids != ids[leader]) | (place != place[leader])))
        # A first run is looked into if its anchor has another run.
        group = np.cumsum(~same_anchor) - 1
        several = np.bincount(group[~same_run]) > 1
        several[0] |= told
        open_ = ~same_run & ~known & several[group]
        if old:
            repeat[0], open_[0] = False, open_[0] and not told
        chosen = np.flatnonzero(repeat | open_)
        out = rows.select(["anchor", "id", "first", "last"]).take(pa.array(chosen))
        yield from out.set_column(0, "anchor", pa.array(anchor[chosen], mask=repeat[chosen])).combine_chunks().to_batches()
        held, told = rows.take(pa.array(leader[-1:])), bool(several[-1])


def _windows(batches):
    """From (id, text, runs to look into) to (digit, id, first, last), a row for each window.

    Within a chunk only the earliest of equal windows keeps its digit; the others are known
    repeats, their digits are null, and those in a row are one."""
    for batch in batches:
        batch = batch.filter(batch.column(2).is_valid())
        for row, body, offsets in chunks(batch.column(1)):
            n = len(offsets) - 1
            ids, runs = batch.column(0).slice(row, n).to_numpy(), batch.column(2).slice(row, n)
            first, last = (c.to_numpy().astype(np.int64) for c in runs.flatten().flatten())
            count = last - first + 1
            text = np.repeat(np.repeat(np.arange(n), runs.value_lengths().to_numpy()), count)
            window = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
            order = np.lexsort((window, text))
            text, window = text[order], window[order]
            at = window + offsets[text]
            sums = np.append(np.uint64(0), np.cumsum(_BYTE[body] * _powers(_BASE, len(body))))
            digit = mix((sums[at + LENGTH] - sums[at]) * _powers(_INVERSE, len(body))[at])
            order = np.lexsort((window, ids[text], digit))
            again = np.zeros(len(at), dtype=bool)
            again[order[1:]] = digit[order[1:]] == digit[order[:-1]]
            joined = np.append(False, again[1:] & again[:-1] & (text[1:] == text[:-1]) & (window[1:] == window[:-1] + 1))[: len(at)]
            starts = np.flatnonzero(~joined)
            ends = np.append(starts[1:], len(at))[: len(starts)] - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(digit[starts].view(np.int64), mask=again[starts]), pa.array(ids[text[starts]]), *(pa.array(window[x].astype(np.int32)) for x in (starts, ends))],
                names=["digit", "id", "first", "last"],
            )


def _window_repeats(batches):
    """From rows of _windows in order to (id, first, last): windows that an earlier row has."""
    latest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        known = batch.column(0).is_null().to_numpy(zero_copy_only=False)
        digit = batch.column(0).fill_null(0).to_numpy()
        same = np.append(latest is not None and latest == digit[0], (digit[1:] == digit[:-1]) & ~known[:-1])
        latest = None if known[-1] else digit[-1]
        yield pa.RecordBatch.from_arrays([c.filter(pa.array(known | same)) for c in batch.columns[1:]], names=["id", "first", "last"])


def _removed(batches):
    """From (id, text, repeated windows) to what is left of the text."""
    for batch in batches:
        sizes, spans, kept = [], [], []
        for text, windows in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()):
            text, own, rest, done = text or b"", [], [], 0
            for window in sorted(windows or [], key=lambda w: w["first"]):
                start, stop = window["first"], min(window["last"] + LENGTH, len(text))
                if own and start <= own[-1]["stop"]:
                    own[-1]["stop"] = max(own[-1]["stop"], stop)
                elif start < stop:
                    own.append({"start": start, "stop": stop})
            for span in own:
                rest.append(text[done : span["start"]])
                done = span["stop"]
            sizes.append(len(text))
            spans.append(own)
            kept.append(b"".join([*rest, text[done:]]))
        kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "removed", "kept"]
        )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: doc_id, n_bytes, removed (spans of bytes, in order), kept (bytes).

    A byte goes if it lies in a string of 100 bytes that also starts earlier: in a text with a
    smaller id, or further up in the same one. Strings are judged on the input and never
    cross texts. Null text is empty. A row whose id is null loses nothing and is no source for
    others. Ids are integers and should be unique: rows that share one lose the same spans.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    runs = texts.where(F.col("id").isNotNull() & (F.octet_length("text") >= LENGTH)).mapInArrow(
        _runs, "anchor long, run long, id long, place int, first int, last int"
    )
    # Known repeats have no digits to meet by; their id deals them out.
    dealt = runs.repartition(F.coalesce("anchor", F.xxhash64("id", "place"))).sortWithinPartitions("anchor", "run", "id", "place")
    found = stored(dealt.mapInArrow(_sorted_runs, "anchor long, id long, first int, last int"), "runs")
    inner = found.where(F.col("anchor").isNotNull()).groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    # The same left join as at the end, so that texts are shuffled once for both.
    windows = texts.join(inner, "id", "left").select("id", "text", "runs").mapInArrow(_windows, "digit long, id long, first int, last int")
    dealt = windows.repartition(F.coalesce("digit", F.xxhash64("id", "first"))).sortWithinPartitions("digit", "id", "first")
    windows = dealt.mapInArrow(_window_repeats, "id long, first int, last int")
    repeats = found.where(F.col("anchor").isNull()).select("id", "first", "last").unionAll(windows)
    by_text = repeats.groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("windows"))
    schema = T.StructType(
        [
            T.StructField("doc_id", T.LongType()),
            T.StructField("n_bytes", T.LongType()),
            T.StructField("removed", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())]))),
            T.StructField("kept", T.BinaryType()),
        ]
    )
    return texts.join(by_text, "id", "left").select("id", "text", "windows").mapInArrow(_removed, schema)
