"""The conversation trie against a brute-force one, on turns made up for this test."""

import collections
import hashlib
import random
import re

import pytest

from starmart.llm import prefix_trie

SCHEMA = "turn long, depth string, conv_id long, role string, text string, a int"


def _brute_force(turns, ids):
    talks = collections.defaultdict(list, {c: [] for c in ids})
    for turn, _, conv, role, text, _ in turns:
        if conv is not None:
            talks[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    talks = {c: [t[1:] for t in sorted(rows)] for c, rows in talks.items()}
    members = collections.defaultdict(list)
    for conv, rows in talks.items():
        for d in range(len(rows) + 1):
            members[tuple(rows[:d])].append(conv)
    children = collections.Counter(path[:-1] for path in members if path)
    leaves, saved = collections.Counter(), collections.Counter()
    for path, inside in members.items():
        twice = (len(inside) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for d in range(len(path) + 1):
            leaves[path[:d]] += path not in children
            saved[path[:d]] += twice
    rows = []
    for path, inside in members.items():
        ends = ",".join(str(c) for c in sorted(inside) if len(talks[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        rows.append((min(inside), len(path), parent, len(inside), children[path], leaves[path], saved[path], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(3)
    rows = []
    for conv in range(60):
        for turn in range(rng.choice([1, 2, 5, 9])):
            text = rng.choice([None, "", "one two", "a\tb c", "long " * 500]) if turn else "hello there"
            rows.append((rng.choice([turn, None]) if turn > 6 else turn, "x", conv, rng.choice(["user", None]), text, 1))
    rows += [rows[0], rows[0], (1, "x", None, "user", "of nobody", 1)]
    rows += [(i, "x", c, "user", f"step {i % 3}", 1) for c in (100, 101, 7_000_000_000) for i in range(40 + c % 2)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("segment,shard", [(1024, 2048), (3, 5)])
def test_trie_equals_brute_force(spark, monkeypatch, turns, segment, shard):
    monkeypatch.setattr(prefix_trie, "SEGMENT", segment)
    monkeypatch.setattr(prefix_trie, "SHARD", shard)
    silent = [5, 500, 501]
    ids = spark.createDataFrame([(c,) for c in [*silent, None, 500]], "conv_id long")
    got = prefix_trie.conversation_trie(spark.createDataFrame(turns, SCHEMA), ids).collect()
    assert sorted(map(tuple, got), key=str) == _brute_force(turns, silent)


def test_ids_of_other_types(spark):
    rows = [("b", 0, "user", "x"), ("a", 0, "user", "x"), ("a", 1, "user", "y")]
    got = prefix_trie.conversation_trie(spark.createDataFrame(rows, "conv_id string, turn int, role string, text string"))
    assert sorted((r.conv_id, r.depth, r.parent_conv_id, r.n_convs) for r in got.collect()) == [("a", 0, None, 2), ("a", 1, "a", 2), ("a", 2, "a", 1)]


def test_no_conversations(spark):
    assert prefix_trie.conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []
