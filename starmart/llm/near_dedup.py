"""Near-duplicate documents by BagMinHash signatures, banding and exact verification.

A text is a bag of word shingles, each weighted by how often it occurs. Signatures agree in
a place with the probability of the bags' weighted Jaccard similarity. Texts that agree in
a whole band of places meet in a bucket, and true overlaps are counted from the texts.

Buckets are not expanded into rows of pairs. First every member is compared with the
smallest one, and what is linked becomes a class. Buckets that still hold several classes
are then dealt out in blocks, and every two blocks meet in a task that compares all of their
texts, unless both are of one class. So no link within a bucket is missed, and rows grow
with the number of blocks, not of pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.bags import HASH_BITS, chunks, mix, shingle_bags, whole
from starmart.llm.components import hang_lower, state
from starmart.llm.shared import keep_listed, stored

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: A pair at the similarity limit misses all bands once in 20,000 times.
BANDS, ROWS = 25, 5
#: Bytes of text in a block, and what each text counts on top, which bounds their number.
BLOCK_BYTES, TEXT_BYTES = 4 << 20, 4096
#: Bytes of text whose shingles are made at once; they take some 35 times as much memory.
AT_ONCE = 1 << 20
#: Shingles that more texts of a task share are counted by matrix products, so many at once.
COMMON, COLUMNS = 48, 1024

_ELEMENT = np.uint64((1 << HASH_BITS) - 1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_STEPS = np.arange(1, 65, dtype=np.uint64) * _STEP


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def bag_signatures(keys: np.ndarray, counts: np.ndarray, texts: int, places: int) -> np.ndarray:
    """BagMinHash signatures, one row of `places` numbers for each text; infinite for empty bags.

    Every shingle has a Poisson process of points over time and weight, split into weight
    levels 0-1, 1-2, 2-4, 4-8 and so on. A text sees the points up to its own weight; each
    falls into a random place, and the place keeps its earliest time. Levels above a weight
    are never looked at, and points are made in order of time up to a limit that fills all
    places of nearly every text; texts with places left get a later limit.
    """
    signature = np.full((texts, places), np.inf)
    text = (keys >> np.uint64(HASH_BITS)).astype(np.int64)
    weight = np.bincount(text, counts, minlength=texts)
    limit = (np.log(places) + 3) / np.maximum(weight, 1)
    open_ = weight > 0
    while open_.any():
        signature[open_] = np.inf
        chosen = np.flatnonzero(open_[text])
        level, lowest = 0, 0
        while chosen.size:
            width = max(1, lowest)
            element, of, most = keys[chosen] & _ELEMENT, text[chosen], counts[chosen]
            seed, time = mix(element + _STEPS[level]), np.zeros(chosen.size)
            while seed.size:
                seed = mix(seed + _STEP)
                time = time - np.log(_uniform(seed)) / (places * width)
                early = time <= limit[of]
                seed, time, of, most = seed[early], time[early], of[early], most[early]
                other = mix(seed ^ _STEP)
                seen = lowest + width * _uniform(mix(other)) < most
                place = ((other[seen] >> np.uint64(32)) * np.uint64(places)) >> np.uint64(32)
                np.minimum.at(signature, (of[seen], place.astype(np.int64)), time[seen])
            level, lowest = level + 1, lowest + width
            chosen = chosen[counts[chosen] > lowest]
        open_ &= np.isinf(signature).any(axis=1)
        limit[open_] *= 2
    return signature


def _signed(bands: int, rows: int, words: int):
    """Function for mapInArrow from (id, text) to (id, bag, bands, load).

    A bag is known by 16 bytes of hash; the load is what the text adds to a block.
    """

    def sign(batches):
        for batch in batches:
            for first, body, offsets in chunks(batch.column(1), AT_ONCE):
                n = len(offsets) - 1
                keys, counts = shingle_bags(body, offsets, words)
                signature = bag_signatures(keys, counts, n, bands * rows).view(np.uint64).reshape(n, bands, rows)
                band = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (n, bands))
                for k in range(rows):
                    band = mix(band * _STEP + signature[:, :, k])
                text, element = (keys >> np.uint64(HASH_BITS)).astype(np.int64), keys & _ELEMENT
                bag = np.zeros((n, 2), dtype=np.uint64)
                for half in (0, 1):
                    np.add.at(bag[:, half], text, mix(mix(element + _STEPS[half]) + counts.astype(np.uint64)))
                empty = np.bincount(text, minlength=n) == 0
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, n * bands + 1, bands, dtype=np.int32)), pa.array(band.reshape(-1).view(np.int64)))
                bags = pa.array([None if none else b.tobytes() for none, b in zip(empty, bag)], pa.binary())
                load = pa.array(np.diff(offsets) + TEXT_BYTES, pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, n), bags, lists, load], names=["id", "bag", "bands", "load"])

    return sign


def _compared(words: int, least: float):
    """Function for mapInArrow from (a, b, text of a, text of b) to (a, b, alike)."""

    def compare(batches):
        for batch in batches:
            for first, body, offsets in chunks(batch.column(2), AT_ONCE):
                n = len(offsets) - 1
                keys, counts = shingle_bags(body, offsets, words)
                others, times = shingle_bags(*whole(batch.column(3).slice(first, n)), words)
                common, left, right = np.intersect1d(keys, others, assume_unique=True, return_indices=True)
                total = sum(np.bincount((k >> np.uint64(HASH_BITS)).astype(np.int64), c, minlength=n) for k, c in ((keys, counts), (others, times)))
                shared = np.bincount((common >> np.uint64(HASH_BITS)).astype(np.int64), np.minimum(counts[left], times[right]), minlength=n)
                alike = pa.array(shared >= least * (total - shared) - 1e-9)
                yield pa.RecordBatch.from_arrays([*(batch.column(k).slice(first, n) for k in (0, 1)), alike], names=["a", "b", "alike"])

    return compare


def _overlaps(column: np.ndarray, row: np.ndarray, n: int) -> np.ndarray:
    """How many columns each two of `n` rows share, above the diagonal. Columns ascend, and rows within them."""
    shared = np.zeros(n * n, dtype=np.float32)
    starts = np.flatnonzero(np.append(True, column[1:] != column[:-1]))
    sizes = np.diff(np.append(starts, len(column)))
    size = np.repeat(sizes, sizes)
    few = size <= COMMON
    at, of = row[few], column[few]
    for step in range(1, min(COMMON, len(at))):
        same = of[step:] == of[:-step]
        if not same.any():
            break
        shared += np.bincount(at[:-step][same] * n + at[step:][same], minlength=n * n)
    shared = shared.reshape(n, n)
    at, of = row[~few], np.repeat(np.cumsum(sizes > COMMON) - 1, sizes)[~few]
    for first in range(0, int(of[-1]) + 1 if of.size else 0, COLUMNS):
        low, high = np.searchsorted(of, [first, first + COLUMNS])
        there = np.zeros((n, COLUMNS), dtype=np.float32)
        there[at[low:high], of[low:high] - first] = 1
        shared += there @ there.T
    return np.triu(shared, 1)


def _links(rows: pa.Table, words: int, least: float) -> pa.RecordBatch:
    """From whole tasks (task, member, text) to links (a, b) that connect what is alike within a task."""
    n, task = rows.num_rows, rows["task"].to_numpy().view(np.uint64)
    elements, texts = [], []
    for first, body, offsets in chunks(rows["text"].combine_chunks(), AT_ONCE):
        keys, times = shingle_bags(body, offsets, words)
        # The second, third and further occurrence of a shingle are elements of their own.
        nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        elements.append(mix(np.repeat(keys & _ELEMENT, times) + nth.astype(np.uint64) * _STEP))
        texts.append(np.repeat((keys >> np.uint64(HASH_BITS)).astype(np.int64) + first, times))
    text = np.concatenate(texts)
    column = mix(np.concatenate(elements) ^ mix(task)[text])
    order = np.argsort(column, kind="stable")
    shared = _overlaps(column[order], text[order], n)
    a, b = np.nonzero(shared)
    both, weight = shared[a, b].astype(np.float64), np.bincount(text, minlength=n)
    alike = both >= least * (weight[a] + weight[b] - both) - 1e-9
    a, b, label = a[alike], b[alike], np.arange(n)
    while (label[a] != label[b]).any():
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
    linked, member = np.flatnonzero(label != np.arange(n)), rows["member"].combine_chunks()
    return pa.RecordBatch.from_arrays([member.take(pa.array(linked)), member.take(pa.array(label[linked]))], names=["a", "b"])


def _linked(words: int, least: float):
    """Function for mapInArrow from (task, member, text), sorted by task, to links (a, b)."""

    def link(batches):
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
            if not rows.num_rows:
                continue
            task = rows["task"].to_numpy()
            size = np.cumsum(pc.binary_length(rows["text"]).fill_null(0).to_numpy() + TEXT_BYTES)
            first = 0
            # Small tasks are worked on together; the last one may go on in the next batch.
            for end in np.flatnonzero(task[1:] != task[:-1]) + 1:
                if size[end - 1] - size[first] >= BLOCK_BYTES // 4 or end == np.searchsorted(task, task[-1]):
                    yield _links(rows.slice(first, end - first), words, least)
                    first = end
            held = rows.slice(first)
        if held is not None:
            yield _links(held, words, least)

    return link


def _blocks(classed: DataFrame) -> DataFrame:
    """From (bucket, member, class, load) to (task, member): tasks in which all members of a bucket meet
    that are not of one class. Large classes have blocks of their own."""
    loads = classed.groupBy("bucket", "class").agg(F.sum("load").alias("of_class"))
    large = F.col("of_class") > BLOCK_BYTES
    several = loads.groupBy("bucket").agg(F.count("*").alias("classes"), F.sum(F.when(~large, F.col("of_class"))).alias("rest")).where("classes > 1")
    parts = lambda load: F.ceil(F.col(load) / BLOCK_BYTES)
    block = F.when(large, F.xxhash64("class", F.pmod(F.xxhash64("member"), parts("of_class")))).otherwise(F.pmod(F.xxhash64("class"), parts("rest")))
    placed = stored(classed.join(loads.join(several, "bucket"), ["bucket", "class"]).select("bucket", block.alias("block"), "member", "class"), "blocks")
    blocks = placed.groupBy("bucket", "block").agg(F.min("class").alias("low"), F.max("class").alias("high"))
    others = blocks.toDF("bucket", "other", "other_low", "other_high")
    meeting = blocks.join(others, "bucket").where("block <= other AND least(low, other_low) <> greatest(high, other_high)")
    tasks = meeting.select("bucket", F.xxhash64("bucket", "block", "other").alias("task"), F.explode(F.array_distinct(F.array("block", "other"))).alias("block"))
    return placed.join(tasks, ["bucket", "block"]).select("task", "member")


def _settled(links: DataFrame) -> DataFrame:
    """Links (u, v) from every node of a component to its smallest one."""
    before, edges = None, hang_lower(links)
    while (now := state(edges)) != before:
        before, edges = now, hang_lower(edges)
    return edges


def _judged(pairs: DataFrame, texts: DataFrame, words: int, least: float) -> DataFrame:
    """The pairs (a, b), and whether their texts are at least as similar as `least`."""
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    kind = texts.schema["id"].dataType.simpleString()
    # Texts are never broadcast: however few they are now, they grow with the data.
    joined = pairs.join(left.hint("merge"), "a").join(right.hint("merge"), "b").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(_compared(words, least), f"a {kind}, b {kind}, alike boolean")


def near_duplicate_classes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    words: int = SHINGLE_WORDS, least: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS,
) -> DataFrame:
    """One row per row of `docs`: doc_id and class_id, the smallest id of its class.

    Texts are linked if the weighted Jaccard similarity of their shingles is `least` or
    more; classes are what links connect. Words stand between ASCII white space. Texts
    without words, null or empty, are in a class of their own, as is a null id. Ids should
    be unique; rows that repeat one share its class. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    signed = stored(
        texts.where(F.col("id").isNotNull()).mapInArrow(
            _signed(bands, rows, words), f"id {kind}, bag binary, bands array<long>, load long"
        ),
        "signatures",
    )
    # Texts with the same bag are one from here on, however many there are.
    same = signed.where(F.col("bag").isNotNull()).groupBy("bag").agg(F.min("id").alias("member"))
    single = stored(signed.join(same, (signed["bag"] == same["bag"]) & (signed["id"] == same["member"])).select("member", "bands", "load"), "singles")
    met = single.select("member", "load", F.explode("bands").alias("bucket"))
    shared = met.groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("member").alias("least"), *(F.bit_xor(F.xxhash64("member", F.lit(k))).alias(f"all{k}") for k in (0, 1))
    )
    # Of buckets with the same members, one is enough.
    shared = shared.where("n > 1").groupBy("n", "least", "all0", "all1").agg(F.min("bucket").alias("bucket")).select("bucket", "least")
    members = stored(met.join(shared, "bucket").select("bucket", "member", "least", "load"), "members")
    # One shuffle by id picks the texts and drops repeated ids, in the same way at every size.
    wanted = members.select(F.col("member").alias("id")).distinct()
    candidates = stored(texts.hint("merge").join(wanted, "id", "left_semi").dropDuplicates(["id"]), "candidates")
    pairs = members.where("member <> least").select(F.col("member").alias("a"), F.col("least").alias("b")).distinct()
    alike = _judged(pairs, candidates, words, least).where("alike").select(F.col("a").alias("u"), F.col("b").alias("v"))
    edges = _settled(stored(alike, "first-links"))
    classed = members.join(edges, members["member"] == edges["u"], "left").select("bucket", "member", F.coalesce("v", "member").alias("class"), "load")
    meeting = _blocks(classed).join(candidates.hint("merge"), F.col("member") == F.col("id")).select("task", "member", "text")
    links = meeting.repartition("task").sortWithinPartitions("task", "member").mapInArrow(_linked(words, least), f"a {kind}, b {kind}")
    edges = _settled(stored(edges.unionAll(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))), "links"))
    firsts = same.select("bag", "member")
    known = signed.join(firsts, "bag", "left").select("id", F.coalesce("member", "id").alias("member")).distinct()
    known = known.join(edges, known["member"] == edges["u"], "left").select("id", F.coalesce("v", "member").alias("member"))
    ids = docs.select(F.col(id_col).alias("doc_id"))
    return ids.join(known, ids["doc_id"] == known["id"], "left").select("doc_id", F.col("member").alias("class_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with one row of each near-duplicate class, the one with the smallest id."""
    classes = near_duplicate_classes(docs, id_col, text_col)
    return keep_listed(docs, [F.col(id_col)], classes.where(F.col("doc_id").eqNullSafe(F.col("class_id"))).select("doc_id"))
