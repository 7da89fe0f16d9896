"""Words that stand together more often than chance, mined from suffix subtrees.

All suffixes of all word sequences, cut after LONGEST words, would form one large tree whose
nodes are phrases and whose leaf totals say how often each occurs. It is built in parts. A
count of the words says how many suffixes begin with each. Where a first word has too many
for one task, it is split by the second word, then the third, until every prefix fits. Prefixes
are then dealt into groups of a bounded number of suffixes, and each group's subtrees are
built on their own: its suffixes are sorted, and a node is a run that shares its first words.

Words, and pairs of words, that are too rare to be part of any phrase end a suffix. Bitmaps of
a fixed size tell tasks which are frequent; the few rare ones they let through only cost time.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import bags
from starmart.llm.bags import mix
from starmart.llm.shared import stored

#: Words of the longest phrase, and how often a phrase must occur.
LONGEST, LEAST = 5, 100
#: Suffixes that a task holds at once at most, at least, and the share of all it aims at in between.
GROUP, SMALL_GROUP, SHARE = 1 << 20, 10_000, 512
#: Words a task reads before it sends their suffixes off together.
BLOCK = 1 << 20
#: Bits of the bitmap of frequent words, a power of two, in buckets of 4 KB.
BITS, BUCKET = 1 << 25, 1 << 15
#: Pairs are counted by hashes of so many bits, in parts of 2^24; the bitmap of frequent ones has 2^PAIR_BITS bits.
HASH_BITS, PAIR_BITS = 30, 27

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BREAK = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", dtype=np.uint8))
_SPACE = np.isin(np.arange(256), np.frombuffer(b" \t", dtype=np.uint8))


def _seed(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")


def _parts(body: np.ndarray, offsets: np.ndarray):
    """A run of texts as it is, or one long text in parts that end between its pieces."""
    if len(body) <= 2 * bags.CHUNK_BYTES:
        yield body, offsets
        return
    breaks = np.append(np.flatnonzero(_BREAK[body]), len(body) - 1)
    cuts = breaks[np.searchsorted(breaks, np.arange(bags.CHUNK_BYTES, len(body), bags.CHUNK_BYTES))] + 1
    edges = np.unique([0, *cuts, len(body)])
    for start, end in zip(edges[:-1], edges[1:]):
        yield body[start:end], np.array([0, end - start])


def _words(batches):
    """(symbols, follows, body, starts, ends, languages) of runs of texts from batches (lang, text).

    A symbol is a hash of a word and its language. `follows` says whether a word comes right
    after the one before it, within one piece of one text.
    """
    for batch in batches:
        langs = batch.column(0).to_pylist()
        seeds = {lang: np.uint64(_seed(lang)) for lang in set(langs)}
        texts = ((first, *part) for first, body, offsets in bags.chunks(batch.column(1)) for part in _parts(body, offsets))
        for first, body, offsets in texts:
            body = np.where((body >= 65) & (body <= 90), body + np.uint8(32), body)
            breaks, inside = _BREAK[body], ~(_BREAK | _SPACE)[body]
            edge = np.zeros(len(body) + 1, dtype=bool)
            edge[offsets] = True
            begins = inside & (edge[:-1] | np.append(True, ~inside[:-1]))
            starts = np.flatnonzero(begins)
            if not starts.size:
                continue
            # A word ends before the next byte that is no part of it, or with its text.
            stops = np.flatnonzero(~np.append(inside, False) | edge)
            ends = stops[np.searchsorted(stops, starts, side="right")]
            text = np.searchsorted(offsets, starts, side="right") - 1
            lengths = np.diff(np.append(starts, len(body)))
            at = np.arange(starts[0], len(body)) - np.repeat(starts, lengths)
            powers = np.cumprod(np.append(np.uint64(1), np.full(int(lengths.max()), _BASE | np.uint64(1))))
            there = inside[starts[0] :] & (at < np.repeat(ends - starts, lengths))
            hashes = np.add.reduceat(np.where(there, _BYTE[body[starts[0] :]], np.uint64(0)) * powers[at], starts - starts[0])
            of = langs[first : first + len(offsets) - 1]
            symbols = mix(mix(hashes) ^ np.array([seeds[lang] for lang in of], dtype=np.uint64)[text])
            piece = np.cumsum(breaks)[starts]
            follows = np.append(False, (text[1:] == text[:-1]) & (piece[1:] == piece[:-1]))
            yield symbols, follows, body, starts, ends, [of[t] for t in text]


def _count_words(batches):
    """How often each word occurs: (symbol, lang, word, n), for a few texts at a time."""
    for symbols, _, body, starts, ends, langs in _words(batches):
        distinct, at, n = np.unique(symbols, return_index=True, return_counts=True)
        data = body.tobytes()
        words = [data[i:j] for i, j in zip(starts[at].tolist(), ends[at].tolist())]
        columns = [pa.array(distinct.view(np.int64)), pa.array([langs[i] for i in at.tolist()], pa.string()), pa.array(words, pa.binary()).cast(pa.string()), pa.array(n)]
        yield pa.RecordBatch.from_arrays(columns, names=["symbol", "lang", "word", "n"])


def _marked(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the bits at some places are set."""
    return (bits[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _runs(batches, words: np.ndarray):
    """(symbols, follows) of BLOCK words or more at a time, without the rare ones."""
    held, size = [], 0
    for symbols, follows, *_ in _words(batches):
        known = _marked(words, symbols % np.uint64(BITS))
        held.append((symbols[known], (follows & known & np.append(False, known[:-1]))[known]))
        size += len(held[-1][0])
        if size >= BLOCK:
            yield tuple(map(np.concatenate, zip(*held)))
            held, size = [], 0
    if size:
        yield tuple(map(np.concatenate, zip(*held)))


def _pairs(symbols: np.ndarray, follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a word follows another, and HASH_BITS bits of hash of the two."""
    at = np.flatnonzero(follows)
    return at, mix(symbols[at - 1] * (_BASE | np.uint64(1)) + symbols[at]) >> np.uint64(64 - HASH_BITS)


def _count_pairs(words, least: int):
    """Function for mapInArrow from texts to (part, block): how often pairs occur, by their hash.

    A part holds the hashes with the same first bits, in order, as distances.
    """

    def count(batches):
        for run in _runs(batches, np.frombuffer(words.value, np.uint8)):
            pairs, n = np.unique(_pairs(*run)[1], return_counts=True)
            part = (pairs >> np.uint64(24)).astype(np.int64)
            edges = np.flatnonzero(np.append(True, np.diff(part) != 0)) if part.size else part
            blocks = []
            for some in np.split(np.arange(len(pairs)), edges[1:]) if part.size else []:
                steps = np.diff(pairs[some] & np.uint64(0xFFFFFF), prepend=np.uint64(0))
                blocks.append(_squeezed(np.concatenate([steps, np.minimum(n[some], least)]).astype(np.uint32).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(part[edges]), pa.array(blocks, pa.binary())], names=["part", "block"])

    return count


def _frequent_pairs(least: int):
    """Function for mapInArrow from (part, block), sorted by part, to (part, bitmap of its frequent pairs).

    The counters of a part take 64 MB, however many pairs there are.
    """

    def bits(counts: np.ndarray) -> bytes:
        return np.packbits((counts >= least).reshape(-1, 1 << HASH_BITS - PAIR_BITS).any(axis=1), bitorder="little").tobytes()

    def add(batches):
        part, counts = None, None
        for batch in batches:
            for of, block in zip(*(c.to_pylist() for c in batch.columns)):
                if of != part:
                    if part is not None:
                        yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([bits(counts)])], names=["part", "bits"])
                    part, counts = of, np.zeros(1 << 24, np.uint32)
                steps, n = np.frombuffer(_expanded(block), np.uint32).reshape(2, -1)
                counts[np.cumsum(steps)] += n
        if part is not None:
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([bits(counts)])], names=["part", "bits"])

    return add


def _suffixes(batches, words, pairs):
    """Suffixes of two words or more, as rows of LONGEST symbols with 0 for none; rare words and pairs end them."""
    words, pairs = (np.frombuffer(b.value, np.uint8) for b in (words, pairs))
    for symbols, follows in _runs(batches, words):
        at, pair = _pairs(symbols, follows)
        follows[at] = _marked(pairs, pair >> np.uint64(HASH_BITS - PAIR_BITS))
        starts = np.flatnonzero(follows) - 1
        rows, there = np.zeros((len(starts), LONGEST), dtype=np.uint64), np.ones(len(starts), dtype=bool)
        for k in range(LONGEST):
            at = np.minimum(starts + k, len(symbols) - 1)
            there &= (starts + k < len(symbols)) & (follows[at] | (k == 0))
            rows[:, k] = np.where(there, symbols[at], np.uint64(0))
        yield rows


def _paths(rows: np.ndarray) -> np.ndarray:
    """Hash of the first one, two, three and more symbols of each row."""
    paths = rows.copy()
    for k in range(1, rows.shape[1]):
        paths[:, k] = mix(paths[:, k - 1] * (_BASE | np.uint64(1)) + rows[:, k])
    return paths


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted array `known`."""
    if not known.size:
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _prefixes(words: int, busy: np.ndarray, bitmaps, share: float):
    """Function for mapInArrow from texts to (words, n): prefixes of `words` words whose first words are
    busy, and that make up `share` or more of the suffixes read together."""

    def count(batches):
        for rows in _suffixes(batches, *bitmaps):
            paths = _paths(rows)
            chosen = np.flatnonzero((rows[:, words - 1] > 0) & _among(paths[:, words - 2], busy))
            _, at, n = np.unique(paths[chosen, words - 1], return_index=True, return_counts=True)
            at, n = at[n >= share * len(rows)], n[n >= share * len(rows)]
            flat = pa.array(rows[chosen[at], :words].reshape(-1).view(np.int64))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, words, dtype=np.int32)), flat)
            yield pa.RecordBatch.from_arrays([lists, pa.array(n)], names=["words", "n"])

    return count


def _squeezed(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _expanded(block: bytes) -> bytes:
    return pa.decompress(block[8:], int.from_bytes(block[:8], "little"), codec="zstd", asbytes=True)


def _packed(rows: np.ndarray, n: np.ndarray, root: np.ndarray) -> bytes:
    """Suffixes of one group in few bytes: distinct symbols once, then their numbers."""
    symbols, codes = np.unique(rows, return_inverse=True)
    small = np.uint16 if len(symbols) <= 1 << 16 else np.uint32
    parts = [np.array([len(symbols), len(rows)], np.int64), symbols, n.astype(np.int64), root.astype(np.uint8), codes.reshape(rows.shape).T.astype(small)]
    return _squeezed(b"".join(p.tobytes() for p in parts))


def _unpacked(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = _expanded(block)
    symbols, rows = np.frombuffer(data, np.int64, 2).tolist()
    at = 16 + 8 * symbols
    root, codes = at + 8 * rows, at + 9 * rows
    small = np.uint16 if symbols <= 1 << 16 else np.uint32
    numbers = np.frombuffer(data, small, LONGEST * rows, codes).reshape(LONGEST, rows).T
    return np.frombuffer(data, np.uint64, symbols, 16)[numbers], np.frombuffer(data, np.int64, rows, at), np.frombuffer(data, np.uint8, rows, root)


def _deal(groups: int, busy: list[np.ndarray], bitmaps):
    """Function for mapInArrow from texts to (group, block of suffixes).

    The root of a suffix is its shortest prefix that is not busy; it decides the group. Busy
    prefixes of k words are counted here and go to a group of their own, -k.
    """

    def split(rows: np.ndarray, paths: np.ndarray, n: np.ndarray):
        for k, known in list(enumerate(busy))[1:]:
            chosen = np.flatnonzero((rows[:, k] > 0) & _among(paths[:, k], known))
            if chosen.size:
                _, at, of = np.unique(paths[chosen, k], return_index=True, return_inverse=True)
                prefixes = rows[chosen[at]].copy()
                prefixes[:, k + 1 :] = 0
                yield -k - 1, _packed(prefixes, np.bincount(of, n[chosen]), np.full(len(at), k + 1))

    def deal(batches):
        for rows in _suffixes(batches, *bitmaps):
            paths = _paths(rows)
            _, at, n = np.unique(paths[:, -1], return_index=True, return_counts=True)
            rows, paths, root = rows[at], paths[at], np.ones(len(at), dtype=np.int64)
            for k, known in enumerate(busy):
                root += (root == k + 1) & _among(paths[:, k], known)
            whole = list(split(rows, paths, n))
            kept = np.flatnonzero((root <= LONGEST) & (rows[np.arange(len(rows)), np.minimum(root, LONGEST) - 1] > 0))
            rows, n, root = rows[kept], n[kept], root[kept]
            group = (mix(paths[kept, root - 1]) % np.uint64(groups)).astype(np.int64)
            order = np.lexsort((rows[:, 1], rows[:, 0], group))
            edges = np.flatnonzero(np.append(True, np.diff(group[order]) != 0)) if order.size else order
            blocks = [_packed(rows[o], n[o], root[o]) for o in np.split(order, edges[1:])] if order.size else []
            numbers = [*group[order][edges].tolist(), *(k for k, _ in whole)]
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int64()), pa.array([*blocks, *(b for _, b in whole)], pa.binary())], names=["group", "block"])

    return deal


def _subtrees(least: int):
    """Function for mapInArrow from (group, block), sorted by group, to the nodes (words, n) of its
    subtrees with two words or more that occur at least so often."""

    def nodes(blocks: list[bytes]):
        rows, n, root = (np.concatenate(c) for c in zip(*map(_unpacked, blocks)))
        order = np.lexsort(rows.T[::-1])
        rows, n, root = rows[order], n[order], root[order]
        new = np.zeros(len(rows), dtype=bool)
        new[0] = True
        for depth in range(1, LONGEST + 1):
            new[1:] |= rows[1:, depth - 1] != rows[:-1, depth - 1]
            starts = np.flatnonzero(new)
            total = np.add.reduceat(n, starts)
            found = starts[(total >= least) & (rows[starts, depth - 1] > 0) & (root[starts] <= depth)]
            if depth > 1 and found.size:
                flat = pa.array(rows[found, :depth].reshape(-1).view(np.int64))
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, depth, dtype=np.int32)), flat)
                yield pa.RecordBatch.from_arrays([lists, pa.array(total[np.searchsorted(starts, found)])], names=["words", "n"])

    def build(batches):
        group, blocks = None, []
        for batch in batches:
            for of, block in zip(*(c.to_pylist() for c in batch.columns)):
                if of != group and blocks:
                    yield from nodes(blocks)
                    blocks = []
                group = of
                blocks.append(block)
        if blocks:
            yield from nodes(blocks)

    return build


def phrase_counts(docs: DataFrame, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """The words of all documents and the phrases that occur at least `least` times.

    Words are (symbol, lang, word, n), rare ones included; phrases are (words, n), with an
    array of symbols, and include single words. Takes text and lang.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.mapInArrow(_count_words, "symbol long, lang string, word string, n long")
    words = stored(counted.groupBy("symbol", "lang", "word").agg(F.sum("n").alias("n")), "words")
    frequent = words.where(F.col("n") >= least)

    at = F.col("symbol").bitwiseAND(F.lit(BITS - 1))
    buckets = frequent.groupBy(F.floor(at / BUCKET).alias("bucket")).agg(F.bitmap_construct_agg(at % BUCKET).alias("bits"))
    bitmap = np.zeros((BITS // BUCKET, BUCKET // 8), dtype=np.uint8)
    for bucket, bits in buckets.toLocalIterator():
        bitmap[bucket] = np.frombuffer(bits, np.uint8)
    frequent_words = spark.sparkContext.broadcast(bitmap.tobytes())
    paired = texts.mapInArrow(_count_pairs(frequent_words, least), "part long, block binary").repartition("part").sortWithinPartitions("part")
    bitmap = np.zeros((1 << HASH_BITS - 24, 1 << PAIR_BITS - HASH_BITS + 21), dtype=np.uint8)
    for part, bits in paired.mapInArrow(_frequent_pairs(least), "part long, bits binary").toLocalIterator():
        bitmap[part] = np.frombuffer(bits, np.uint8)
    bitmaps = frequent_words, spark.sparkContext.broadcast(bitmap.tobytes())

    total = frequent.agg(F.sum("n")).first()[0] or 0
    group = min(GROUP, max(total // SHARE, SMALL_GROUP))
    # A prefix is busy if it begins more suffixes than a group holds, or nearly so: where it is rare among
    # those read together, it is not counted. Busy ones are fewer than twice all suffixes by a group's size.
    busy = []
    prefixes = frequent.select(F.array("symbol").alias("words"), "n")
    for length in range(1, LONGEST + 1):
        large = prefixes.where(F.col("n") > group / 2).collect()
        if not large:
            break
        rows = np.array([r.words for r in large], dtype=np.int64).view(np.uint64)
        busy.append(np.sort(_paths(rows)[:, -1]))
        if length < LONGEST:
            found = texts.mapInArrow(_prefixes(length + 1, busy[-1], bitmaps, group / total / 2), "words array<long>, n long")
            prefixes = found.groupBy("words").agg(F.sum("n").alias("n"))

    groups = max(1, -(-total // group))
    dealt = texts.mapInArrow(_deal(groups, busy, bitmaps), "group long, block binary").repartition("group").sortWithinPartitions("group")
    phrases = dealt.mapInArrow(_subtrees(least), "words array<long>, n long")
    single = frequent.select(F.array("symbol").alias("words"), "n")
    return words, stored(phrases.unionAll(single), "phrases")


def collocations(docs: DataFrame, least: int = LEAST, top: int = 2000) -> DataFrame:
    """The phrases of each language whose words attract each other most.

    Takes text and lang; null texts are empty, a null lang is `und`, other columns are ignored and repeated
    documents count each time. Letters A-Z are lower-cased, phrases stay within pieces
    between `.,;:!?` and line ends, and words stand between spaces and tabs. A phrase of 2 to
    LONGEST words that occurs `a` times, `least` at least, is cut in two where that gives the
    lowest score floor(1000 * a * n / (l * r)): l and r count its parts, n all words of the
    language. Of equal scores the earliest cut counts. Phrases that always stand within one
    longer phrase are left out. Returns lang, rank, phrase, a, l, r, n and score of the first
    `top` phrases by score, then a, then phrase. Without frequent phrases there are no rows.
    """
    words, counts = phrase_counts(docs, least)
    longer = counts.where(F.size("words") > 2)
    parts = longer.select(F.explode(F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))).alias("words"), "n").distinct()
    phrases = counts.where(F.size("words") > 1).join(parts, ["words", "n"], "left_anti").withColumnRenamed("n", "a")

    cuts = phrases.select("words", "a", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("cut")).select(
        "words", "a", "cut", F.expr("slice(words, 1, cut)").alias("left"), F.expr("slice(words, cut + 1, size(words) - cut)").alias("right")
    )
    cuts = cuts.join(counts.select(F.col("words").alias("left"), F.col("n").alias("l")), "left").join(counts.select(F.col("words").alias("right"), F.col("n").alias("r")), "right")
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    language = words.where(F.col("n") >= least).select("symbol", "lang", "word")
    exact = "(CAST(1000 * a AS DECIMAL(19)) * CAST(n AS DECIMAL(19))) DIV (CAST(l AS DECIMAL(19)) * CAST(r AS DECIMAL(19)))"
    scored = cuts.withColumn("symbol", F.col("words")[0]).join(language.drop("word"), "symbol").join(sizes, "lang").withColumn("score", F.expr(exact))
    best = scored.groupBy("words", "lang", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))

    spelled = best.select("words", F.posexplode("words").alias("at", "symbol")).join(language.drop("lang"), "symbol")
    spelled = spelled.groupBy("words").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelled"))
    named = best.join(spelled, "words").select("lang", F.array_join("spelled.word", " ").alias("phrase"), "a", "best.l", "best.r", "n", "best.score")
    ranked = named.selectExpr("lang", "row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank", "phrase", "a", "l", "r", "n", "score").where(F.col("rank") <= top)
    return ranked.withColumn("rank", F.col("rank").cast("long"))
