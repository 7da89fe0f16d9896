"""License scans by matching templates as automata over words.

A template has mandatory wording, regions that may be left out and regions that may be
replaced. It is compiled to a nondeterministic automaton whose steps are words. A place in
a text matches if the automaton accepts there, that is, if all mandatory words follow each
other exactly, whatever stands in the replaceable regions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes that part words become spaces, A-Z become a-z. Words are what is left between.
_LOWER = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)
_MARKS = re.compile(r"\[\[|\]\]|\{\{\d+-\d+\}\}|(?:(?!\[\[|\]\]|\{\{).)+", re.S)


def words_of(text: str) -> list[bytes]:
    """Words of digits, letters and all non-ASCII characters, in lower case (A-Z only)."""
    return text.encode().translate(_LOWER).split()


@dataclass
class Automaton:
    """`steps[s]` lists (word or None for any, next state); `skips[s]` the states reached for free."""

    label: str
    steps: list[list[tuple[bytes | None, int]]] = field(default_factory=lambda: [[]])
    skips: list[set[int]] = field(default_factory=lambda: [set()])

    @classmethod
    def compile(cls, label: str, template: str) -> "Automaton":
        made, opened = cls(label), []
        for mark in _MARKS.findall(template):
            if mark == "[[":
                opened.append(made.last)
            elif mark == "]]":
                made.skips[opened.pop()].add(made.last)
            elif mark.startswith("{{"):
                least, most = map(int, mark[2:-2].split("-"))
                before = [made.step(None) for _ in range(most)]
                for state in before[least:]:
                    made.skips[state].add(made.last)
            else:
                for word in words_of(mark):
                    made.step(word)
        return made

    @property
    def last(self) -> int:
        return len(self.steps) - 1

    def step(self, word: bytes | None) -> int:
        """Adds a state that `word` leads to; returns the state before it."""
        before = self.last
        self.steps.append([])
        self.skips.append(set())
        self.steps[before].append((word, before + 1))
        return before

    def closed(self, states: set[int]) -> set[int]:
        todo = list(states)
        while todo:
            new = self.skips[todo.pop()] - states
            states |= new
            todo.extend(new)
        return states

    def first_words(self) -> set[bytes]:
        return {word for s in self.closed({0}) for word, _ in self.steps[s]}

    def end_of_match(self, words: list[bytes], start: int) -> int | None:
        """End of the longest accepted run of words from `start`."""
        states, end = self.closed({0}), None
        for at in range(start, len(words)):
            states = self.closed({to for s in states for word, to in self.steps[s] if word is None or word == words[at]})
            if not states:
                break
            if self.last in states:
                end = at + 1
        return end


SPANS = T.ArrayType(
    T.StructType([T.StructField("label", T.StringType()), T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())])
)


def license_spans(docs: DataFrame, templates: list[tuple[str, str]], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: doc_id, n_words, spans (label, start, stop in words, from 0).

    `templates` are (label, template); every place where one matches gives a span, in order
    of start. A template must start with a mandatory or optional word, not a replaceable
    region. Null text has no words; other columns are ignored.
    """
    automata = [Automaton.compile(label, template) for label, template in templates]
    by_first: dict[bytes, list[Automaton]] = {}
    for automaton in automata:
        for word in automaton.first_words():
            by_first.setdefault(word, []).append(automaton)
    span_type = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("stop", pa.int64())]))

    def scan(batches):
        for batch in batches:
            counts, spans = [], []
            for text in batch.column(1).to_pylist():
                words, found = words_of(text or ""), []
                for at in [i for i, word in enumerate(words) if word in by_first]:
                    for automaton in by_first[words[at]]:
                        if end := automaton.end_of_match(words, at):
                            found.append({"label": automaton.label, "start": at, "stop": end})
                counts.append(len(words))
                spans.append(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(spans, span_type)], names=["doc_id", "n_words", "spans"]
            )

    schema = T.StructType([T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("n_words", T.LongType()), T.StructField("spans", SPANS)])
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(scan, schema)
