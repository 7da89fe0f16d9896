"""Collocations against a brute-force count, on texts made up for this test."""

import collections
import random
import re

import pytest

from starmart.llm import bags, phrases


def _brute_force(rows, least, top):
    counts, sizes = collections.defaultdict(collections.Counter), collections.Counter()
    lower = str.maketrans({chr(65 + i): chr(97 + i) for i in range(26)})
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = []
    for lang, n in counts.items():
        frequent = {p for p, a in n.items() if len(p) > 1 and a >= least}
        inner = {p[i:j] for p in frequent for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and n[p] >= n[p[i:j]]}
        listed = []
        for p in frequent - inner:
            score, k = min((1000 * n[p] * sizes[lang] // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
            listed.append((-score, -n[p], " ".join(p).encode(), n[p[:k]], n[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(listed)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    words = ["The", "the", "of", "état", "中文", "x-1", "\x01", "A", "b", "Ö"]
    sentence = lambda: rng.choice([" ", "\t", "  "]).join(rng.choices(words, [40, 20, 9, 5, 3, 2, 2, 2, 1, 1], k=rng.randint(0, 30)))
    text = lambda: "".join(sentence() + rng.choice([".", ", ", "\n", "!?", " ; "]) for _ in range(rng.randint(0, 12)))
    made = [(text(), rng.choice(["en", "fr", None, "und"])) for _ in range(150)]
    return [*made, made[0], made[0], (None, "en"), ("", None), ("the of état the of " * 800 + "end", "en")]


@pytest.mark.parametrize("group,part", [(1 << 20, 2 << 20), (60, 100)])
def test_collocations_equal_brute_force(spark, monkeypatch, rows, group, part):
    monkeypatch.setattr(phrases, "GROUP", group)
    monkeypatch.setattr(phrases, "SMALL_GROUP", group)
    monkeypatch.setattr(phrases, "BLOCK", 50 * part)
    monkeypatch.setattr(bags, "CHUNK_BYTES", part)
    docs = spark.createDataFrame([(*r, i, 7, "w") for i, r in enumerate(rows)], "text string, lang string, doc_id long, n long, words string")
    got = phrases.collocations(docs, least=8, top=25)
    assert sorted(map(tuple, got.collect())) == _brute_force(rows, 8, 25)


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []
