"""Exact deduplication with Patricia tries that record the owner of every text.

Each task first merges its own rows in a compressed radix trie of full byte strings, so a
text that fills a third of the corpus leaves every task as one row. The merged texts are
then partitioned by length and content hash, and a second trie per partition finds the
owner and the number of copies of each text. Rows arrive there in (length, hash) order:
once a trie holds more than its budget of bytes, everything before the current key is
final, is emitted, and makes room. Memory is bounded by that budget and one text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRIE_BYTES = 48 << 20


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix of two byte strings."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class PatriciaTrie:
    """A radix trie with compressed edges. A node is [owner record or None, edges], where
    edges maps a first byte to (label, node)."""

    def __init__(self) -> None:
        self.root: list = [None, {}]
        self.held = 0

    def record(self, key: bytes) -> list:
        """The node of `key`, made if it is new; its first item is the caller's to set."""
        node, at = self.root, 0
        while at < len(key):
            edge = node[1].get(key[at])
            if edge is None:
                leaf = [None, {}]
                node[1][key[at]] = (key[at:], leaf)
                self.held += len(key) - at + 400
                return leaf
            label, child = edge
            if not key.startswith(label, at):
                shared = _common(label, key[at : at + len(label)])
                fork = [None, {label[shared]: (label[shared:], child)}]
                node[1][key[at]] = (label[:shared], fork)
                child = fork
                at += shared
            else:
                at += len(label)
            node = child
        return node

    def items(self) -> Iterator[tuple[bytes, object]]:
        """(key, record) of every key, one subtree after the other."""
        stack = [(b"", self.root)]
        while stack:
            prefix, (record, edges) = stack.pop()
            if record is not None:
                yield prefix, record
            stack.extend((prefix + label, node) for label, node in edges.values())


def _owner(a, b, largest: bool):
    """The larger (or smaller) of two ids; an id wins over null."""
    if a is None or b is None:
        return b if a is None else a
    return max(a, b) if largest else min(a, b)


def _merger(schema: pa.Schema, largest: bool, sorted_rows: bool, with_text: bool, budget: int):
    """Function for mapInArrow over rows (n_bytes, digest, body, owner, copies)."""

    def emit(trie: PatriciaTrie) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for key, (digest, owner, copies) in trie.items():
            rows.append((len(key), digest, key, owner, copies) if with_text else (len(key), digest, owner, copies))
            held += len(key) if with_text else 0
            if held > 16 << 20 or len(rows) == 20_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def merge(batches):
        trie, last = PatriciaTrie(), None
        for batch in batches:
            lengths, digests, bodies, owners, copies = (c for c in batch.columns)
            for i in range(batch.num_rows):
                digest = digests[i].as_py()
                if trie.held > budget and not (sorted_rows and digest == last):
                    yield from emit(trie)
                    trie = PatriciaTrie()
                node = trie.record(bodies[i].as_py())
                owner, count = owners[i].as_py(), copies[i].as_py()
                if node[0] is None:
                    node[0] = (digest, owner, count)
                else:
                    node[0] = (digest, _owner(node[0][1], owner, largest), node[0][2] + count)
                last = digest
        yield from emit(trie)

    return merge


def text_owners(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest", trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """One row per distinct text: n_bytes, text_sha256, keep_id, group_size.

    Null text counts as empty. `keep` says whether the largest or the smallest id owns a
    text; null ids own one only if no other id has it.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_col].dataType
    body = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.octet_length(body).cast("long").alias("n_bytes"),
        F.sha2(body, 256).alias("text_sha256"),
        body.cast("binary").alias("body"),
        F.col(id_col).alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
    )
    owner = [T.StructField("n_bytes", T.LongType()), T.StructField("text_sha256", T.StringType())]
    rest = [T.StructField("keep_id", id_type), T.StructField("group_size", T.LongType())]
    merged, final = T.StructType([*owner, T.StructField("body", T.BinaryType()), *rest]), T.StructType([*owner, *rest])

    def arrow(schema: T.StructType) -> pa.Schema:
        return spark.createDataFrame([], schema).toArrow().schema

    largest = keep == "largest"
    local = rows.mapInArrow(_merger(arrow(merged), largest, False, True, trie_bytes), merged)
    dealt = local.repartition("n_bytes", "text_sha256").sortWithinPartitions("n_bytes", "text_sha256")
    return dealt.mapInArrow(_merger(arrow(final), largest, True, False, trie_bytes), final)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest") -> DataFrame:
    """One row per row of `docs`: its id, keep_id, group_size, kept and text_sha256.

    Texts are equal when their bytes are; null counts as empty. `kept` is true for the row
    whose id owns the text. Rows that repeat both id and text are all marked kept; see
    `drop_exact_duplicates` to leave one of them. An empty table gives an empty result,
    and other columns are ignored.
    """
    owners = text_owners(docs, id_col, text_col, keep)
    body = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.octet_length(body).cast("long").alias("n_bytes"), F.sha2(body, 256).alias("text_sha256")
    )
    return rows.join(owners, ["n_bytes", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest") -> DataFrame:
    """`docs` with one row of each distinct text, all columns as they were. Of rows that
    repeat both id and text, any one stays."""
    owners = text_owners(docs, id_col, text_col, keep).select(F.struct("keep_id", "text_sha256").alias("owner"))
    digest = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    packed = docs.select(F.struct(F.col(id_col).alias("keep_id"), digest.alias("text_sha256")).alias("owner"), F.struct("*").alias("row"))
    return packed.join(owners, "owner", "left_semi").dropDuplicates(["owner"]).select("row.*")
