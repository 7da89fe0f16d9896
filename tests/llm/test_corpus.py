"""Corpus operators against brute force, on small rows made up for these tests."""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm import chat, exact_dedup, language, licenses, line_templates, mixing, near_dedup, packing, quality, repeats
from starmart.llm.license_texts import PHRASES, TEMPLATES
from starmart.llm.queries import conversation_digests
from starmart.llm.tokens import ByteBPE

SCHEMA = "doc_id long, text string, source string, lang string, kept boolean, size long, owner string"


def _table(spark, texts, sources=None, langs=None):
    """Documents with extra columns whose names the operators use themselves."""
    n = len(texts)
    rows = zip(range(n), texts, sources or [None] * n, langs or [None] * n, [None] * n, [3] * n, ["x"] * n)
    return spark.createDataFrame(list(rows), SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeèß中") for _ in range(rng.randint(1, 6)))
    prose = lambda n: " ".join(word() for _ in range(n)) + "."
    base = [prose(rng.randint(60, 200)) for _ in range(12)]
    near = [t.replace(t.split()[40], "changed") for t in base[:5]]
    passage = prose(70)
    shared = [f"{prose(30)}\n{passage}\n{prose(40)}" for _ in range(4)]
    odd = [None, "", " \n\t", "a", "one two", "la " * 3000, "x" * 20_000, "\n".join(["menu | a | b | c | d"] * 5)]
    return [*base, *near, *shared, *odd, base[0], base[0], None, "", passage]


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_exact_duplicates(spark, texts):
    groups = collections.defaultdict(list)
    for i, text in enumerate(texts):
        groups[text or ""].append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    docs = _table(spark, texts)
    assert {r[0]: tuple(r)[1:] for r in exact_dedup.exact_duplicates(docs).collect()} == want
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(map(max, groups.values()))


def test_small_tries_give_the_same_owners(spark, texts):
    docs = _table(spark, texts)
    assert sorted(exact_dedup.text_owners(docs, trie_bytes=1).collect()) == sorted(exact_dedup.text_owners(docs).collect())


def _bag(text):
    words = (text or "").encode().split()
    return collections.Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))) if words else collections.Counter()


def test_near_duplicate_classes(spark, texts):
    root, bags = list(range(len(texts))), [_bag(t) for t in texts]
    for i in range(len(texts)):
        for j in range(i):
            if bags[i] and (bags[i] & bags[j]).total() >= 0.8 * (bags[i] | bags[j]).total():
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    docs = _table(spark, texts)
    assert {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(docs).collect()} == dict(enumerate(root))
    left = near_dedup.drop_near_duplicates(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == set(root)


@pytest.mark.parametrize("block", [near_dedup.BLOCK_BYTES, 600_000])
def test_near_duplicates_within_a_family(spark, monkeypatch, block):
    # All texts are about 0.75 alike; only numbers 2k and 2k + 1 are over 0.8.
    monkeypatch.setattr(near_dedup, "BLOCK_BYTES", block)
    words = lambda kind, n: " ".join(f"{kind}{i}" for i in range(n))
    family = [f"{words('all', 180)} {words(f'pair{i // 2}x', 9)} {words(f'own{i}x', 17)}" for i in range(600)]
    bags = [_bag(t) for t in family[:3]]
    alike = [(bags[0] & b).total() / (bags[0] | b).total() for b in bags[1:]]
    assert alike[0] > 0.8 > alike[1] > 0.7
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(_table(spark, family)).collect()}
    assert got == {i: i - i % 2 for i in range(600)}


def test_repeated_strings(spark, texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        body = (text or "").encode()
        gone = np.zeros(len(body), dtype=bool)
        for k in range(len(body) - 99):
            gone[k : k + 100] |= body[k : k + 100] in seen
            seen.add(body[k : k + 100])
        want[i] = bytes(np.frombuffer(body, np.uint8)[~gone])
    assert {r.doc_id: bytes(r.kept) for r in repeats.remove_repeats(_table(spark, texts)).collect()} == want


def test_runs_around_one_string_are_not_held():
    def rows():
        for i in range(50):
            taken.append(i)
            columns = [[7] * 4, [4 * i + k for k in range(4)], [4 * i + k for k in range(4)], *[[0] * 4] * 3]
            kinds = [pa.int64()] * 3 + [pa.int32()] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=repeats.RUN)

    taken = []
    found = repeats._sorted_runs(rows())
    first = next(found)
    assert len(taken) == 1
    assert [i for batch in [first, *found] for i in batch.column("id").to_pylist()] == list(range(200))


def test_mixture_comes_near_its_targets(spark):
    rng = random.Random(1)
    sources = [rng.choice(["a", "a", "a", "b", "c", None]) for _ in range(600)]
    rows = mixing.mixture(_table(spark, ["w " * rng.randint(0, 9) for _ in sources], sources))
    assert rows.where("taken > 2 * size").isEmpty()
    per = rows.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size")).collect()
    assert all(abs(r.taken - r.target) <= 9 and r.target <= 2 * r["size"] for r in per)
    assert abs(sum(r.target for r in per) - 1.5 * sum(r["size"] for r in per)) < 1e-6


def test_texts_without_words_are_not_taken_more_often(spark):
    docs = _table(spark, ["a b c", "", None, " "] * 40, ["x"] * 80 + ["y"] * 80)
    assert max(r["count"] for r in mixing.mix(docs).groupBy("doc_id").count().collect()) <= 2
    assert max(r.copies for r in mixing.mixture(docs, weights=(1, 1), share=2.0).collect()) == 2


def test_packing_has_every_token_once_and_no_gap(spark, texts, vocabulary):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_str(vocabulary)
    ids = {i: [*plain.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}
    rows = packing.pack(_table(spark, texts), vocabulary, capacity=64).toPandas().sort_values(["sequence_id", "offset"])
    for row in rows.itertuples():
        piece = np.array(ids[row.doc_id][row.start : row.start + row.length], "<u4").tobytes()
        assert packing.zlib.crc32(piece) == row.ids_crc32
    assert rows.groupby("doc_id").length.sum().to_dict() == {i: len(x) for i, x in ids.items()}
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all()
    assert rows.groupby("sequence_id").length.sum().max() <= 64


def test_plans_use_every_piece_and_beat_best_fit():
    rng = random.Random(2)
    for capacity, longest in ((64, 64), (1024, 1024), (1024, 400)):
        counts = collections.Counter(rng.randint(1, longest) for _ in range(3000))
        plan = packing.plan_sequences(counts, capacity)
        used = collections.Counter()
        for lengths, times in plan:
            assert sum(lengths) <= capacity
            for length in lengths:
                used[length] += times
        assert used == counts
        # Best fit decreasing, one piece after the other.
        gaps = []
        for length in sorted(counts.elements(), reverse=True):
            fits = [gap for gap in gaps if gap >= length]
            gap = min(fits) if fits else capacity
            if fits:
                gaps.remove(gap)
            gaps.append(gap - length)
        assert sum(times for _, times in plan) <= len(gaps)


def test_token_ids_of_odd_spacing(vocabulary):
    from tokenizers import Tokenizer

    plain, own = Tokenizer.from_str(vocabulary), ByteBPE(vocabulary)
    for text in ["a <|endoftext|> b", "<|endoftext|><|endoftext|>  x", "<|endof", "", " ", "  a  b", "a \n b", "a  b", "I'm  it's\t\t x", " lead", "trail ", "a\x1c b", "é 中文 12 3"]:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


def test_text_counts(spark, texts):
    docs = _table(spark, texts).select("doc_id", "text")
    for row in quality.with_text_counts(docs).collect():
        words, covered = re.findall("[^\x20\x09-\x0D]+", row.text or ""), set()
        windows = list(zip(words, words[1:], words[2:]))
        often = collections.Counter(windows)
        for i, window in enumerate(windows):
            covered |= {i, i + 1, i + 2} if often[window] > 1 else set()
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))


def test_lines_are_judged_before_documents(spark):
    prose = "A plain sentence that ends as it should."
    docs = _table(spark, [f"{prose}\nhome | news | shop | help", "home | news | shop | help", f"{prose}\n{prose}\nAll rights reserved.", None])
    got = {r.doc_id: r for r in quality.clean_lines(docs).collect()}
    assert [got[i].clean_text for i in range(4)] == [prose, "", f"{prose}\n{prose}", ""]
    assert [got[i].accepted for i in range(4)] == [False, False, True, False]


def test_menu_words_go_and_prose_of_any_script_stays(spark):
    menu = "\n".join(["Home.", "Products.", "About us.", "Contact."] * 5)
    prose = ["यह एक छोटा वाक्य है।", "هل هذه جملة قصيرة؟", "یہ ایک چھوٹا جملہ ہے۔"]
    accepted = {r.doc_id: r.accepted for r in quality.clean_lines(_table(spark, [menu, *prose])).collect()}
    assert [accepted[i] for i in sorted(accepted)] == [False, True, True, True]


def test_template_lines_go_and_prose_stays(spark):
    texts = [f"Text {chr(97 + i)} is its own.\nPage {i} of the daily news archive" for i in range(12)]
    got = line_templates.remove_template_lines(_table(spark, [*texts, None, ""])).collect()
    assert {r.doc_id: r.text for r in got} == {i: t.split("\n")[0] for i, t in enumerate(texts)} | {12: None, 13: ""}


def test_lines_of_one_document_stay(spark):
    # Twelve lines of one form in one document, and two more in others, are no page furniture.
    items = "flour sugar milk water butter honey salt yeast cocoa cream rice oats".split()
    steps = [f"Then add one more cup of {item}" for item in items]
    got = line_templates.remove_template_lines(_table(spark, ["\n".join(steps), "\n".join(steps[:3]), steps[4]])).collect()
    assert {r.doc_id: r.n_removed for r in got} == {0: 0, 1: 0, 2: 0}


def test_templates_equal_brute_force(spark):
    rng = random.Random(4)
    line = lambda: " ".join(["see", "the", rng.choice(["page", "list"]), *(rng.choice(["of", "for", "x", "7", "all"]) for _ in range(rng.randint(2, 3)))])
    texts = ["\n".join(line() for _ in range(rng.randint(1, 6))) for _ in range(60)]
    plain = lambda text: [tuple("<*>" if re.search("[0-9]", w) else w for w in row.split()) for row in text.split("\n")]
    leaf = lambda words: (len(words), words[:3])
    having = collections.defaultdict(set)
    for doc, text in enumerate(texts):
        for words in plain(text):
            for at, word in enumerate(words):
                having[leaf(words), at, word].add(doc)
    form = lambda words: (leaf(words), tuple(w if w != "<*>" and len(having[leaf(words), at, w]) >= 10 else "<*>" for at, w in enumerate(words)))
    following = collections.defaultdict(set)
    for doc, text in enumerate(texts):
        for words in plain(text):
            following[form(words)].add(doc)
    gone = {f for f, docs in following.items() if len(docs) >= 10 and sum(w != "<*>" for w in f[1]) >= 0.6 * len(f[1])}
    want = {doc: sum(form(words) in gone for words in plain(text)) for doc, text in enumerate(texts)}
    assert 0 < sum(want.values()) < sum(len(plain(t)) for t in texts)
    assert {r.doc_id: r.n_removed for r in line_templates.remove_template_lines(_table(spark, texts)).collect()} == want


def test_long_template_lines_go(spark):
    passage = " ".join(f"word{chr(97 + i % 26) * (1 + i // 26)}" for i in range(60))
    wide = f"see {'x' * 2000} here"
    texts = [f"Text {chr(97 + i)} is its own.\n{passage}\n{wide}" for i in range(12)]
    own = " ".join(["An", "own", "paragraph", *(f"w{'y' * i}" for i in range(60))])
    got = line_templates.remove_template_lines(_table(spark, [*texts, own])).collect()
    assert {r.doc_id: r.text for r in got} == {i: t.split("\n")[0] for i, t in enumerate(texts)} | {12: own}


def test_license_templates(spark):
    mit = dict(TEMPLATES)["mit-text"].replace("[[including the next paragraph]]", "").replace("{{1-20}}", "the authors or copyright holders")
    docs = _table(spark, [f"(c) me. {mit}", mit.replace("sublicense", "resell"), "The MIT  License; the mit-license", None])
    found = licenses.license_spans(docs, [(label, phrase) for phrase, label in PHRASES] + TEMPLATES).collect()
    assert {r.doc_id: [(s.label, s.start) for s in r.spans] for r in found} == {0: [("mit-text", 2)], 1: [], 2: [("mit", 1), ("mit", 4)], 3: []}


def test_chat_parts_and_escapes(spark):
    # Made-up turns: one has control strings in its text, one has attachments.
    for text in ["<|end|>", "<\\|end|>", "</s>[INST] x [/INST]", "<<|text|>", "", "a\\"]:
        assert chat.read_turn(chat.format_turn("us<|text|>er", [{"type": "text", "text": text}], "assistant", chat.Expansion())[0]) == ("us<|text|>er", text)
    part = "named_struct('type', '{}', 'text', {}, 'ref', {}, 'width', 56, 'height', 28, 'seconds', 2.0D, 'pages', 1)"
    parts = F.expr(f"array({part.format('text', repr('see '), 'null')}, {part.format('image', 'null', repr('a.png'))}, {part.format('audio', 'null', repr('b.wav'))})")
    turns = spark.createDataFrame([(1, 0, "assistant", "x")], "conv_id long, turn long, role string, formatted string")
    row = chat.format_turns(turns, parts).first()
    assert row.formatted == "<|turn|>assistant<|text|>see <|image:0|><|audio:1|><|end|>"
    assert [tuple(a) for a in row.attachments] == [("image", "a.png", 2), ("audio", "b.wav", 50)]
    assert [row.formatted[s.start : s.stop] for s in row.loss] == ["see "]


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    words = {"en": "the of and that with this from".split(), "de": "der und die nicht mit ist für".split()}
    langs = [rng.choice(["en", "de"]) for _ in range(120)]
    docs = _table(spark, [" ".join(rng.choices(words[x], k=20)) for x in langs], langs=langs)
    model = language.fit(docs.where("doc_id < 80"))
    found = language.identify(docs.where("doc_id >= 80"), model).collect()
    assert all(r.lang_pred == langs[r.doc_id] and 0.5 < r.score <= 1 for r in found)
    assert language.identify(_table(spark, [None, "12 !"]), model).collect()[0][1:] == ("und", 0.0)
    assert language.fit(docs.limit(0)).predict("the") == ("und", 0.0)
    assert language.keep_identified(_table(spark, ["der und die", "12"]), model).count() == 1


@pytest.mark.parametrize(
    "operator",
    [exact_dedup.exact_duplicates, exact_dedup.drop_exact_duplicates, near_dedup.near_duplicate_classes, repeats.remove_repeats,
     mixing.mixture, mixing.mix, quality.clean_lines, line_templates.remove_template_lines],
)
def test_empty_tables(spark, operator):
    assert operator(_table(spark, ["a"]).limit(0)).count() == 0


def test_digests_of_conversations_with_small_ids(spark):
    # Made-up turns; ids are of the type int here, and a null text is empty.
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "assistant", "b"), (2, 0, "user", None)], "conv_id int, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars) for r in conversation_digests(turns).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {1: (2, digest("user\na\nassistant\nb\n"), 1), 2: (1, digest("user\n\n"), 0)}
