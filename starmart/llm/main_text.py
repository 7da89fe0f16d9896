"""The main text of web pages, by a recurrent labeller of blocks.

A page is read as a sequence of blocks of text. Each is described by the names on the way to
it (elements, classes, ids), its words, and its shape. An LSTM runs over the sequence in
both directions, so that what stands around a block helps to tell whether it is part of the
article. The labeller learns from made-up pages, so it needs no labelled ones.
"""

from __future__ import annotations

import functools
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.page_blocks import PATH_BITS, WORD_BITS, Block, bucket, page_blocks
from starmart.llm.page_layouts import MARK, training_page
from starmart.llm.shared import free_name

#: Length of the vectors of names and words, of a block's shape, and of an LSTM's state.
VECTOR, SHAPE, STATE = 16, 7, 24
#: Made-up pages to learn from, how often, and how many at a time.
PAGES, EPOCHS, BATCH = 1600, 5, 32
#: Blocks labelled at once (more only for one long page).
BLOCKS = 1 << 14


class Sequences:
    """Descriptions of the blocks of some pages, one after the other."""

    def __init__(self, pages: list[list[Block]], known: dict[str, int]):
        blocks = [b for page in pages for b in page]
        words = [b.text.split() for b in blocks]
        for word in {w for ws in words for w in ws}.difference(known):
            known[word] = bucket(word.lower(), WORD_BITS)
        self.lengths = np.array([len(p) for p in pages])
        self.names = [np.fromiter((n for b in blocks for n in b.path), np.int64), np.array([len(b.path) for b in blocks])]
        self.words = [np.fromiter((known[w] for ws in words for w in ws), np.int64), np.array([len(ws) for ws in words])]
        size = np.array([len(b.text) for b in blocks], dtype=float)
        last = [b.text[-1] for b in blocks]
        self.shape = np.stack(
            [
                np.log1p(size) / 5, np.log1p(self.words[1]) / 4, np.array([b.linked for b in blocks]) / np.maximum(size, 1),
                np.array([c in ".!?。।؟" for c in last], float), np.array([b.text[0].isupper() for b in blocks], float),
                np.array([b.text.count(",") for b in blocks]) / np.maximum(self.words[1], 1), np.ones(len(blocks)),
            ],
            axis=1,
        ) if blocks else np.zeros((0, SHAPE))

    def places(self) -> tuple[np.ndarray, np.ndarray]:
        """Each block's place in its page, and the page."""
        page = np.repeat(np.arange(len(self.lengths)), self.lengths)
        return np.arange(len(page)) - np.repeat(np.cumsum(self.lengths) - self.lengths, self.lengths), page


def _means(vectors: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The mean vector of each run of ids; no run is empty."""
    return np.add.reduceat(vectors[ids], np.cumsum(sizes) - sizes) / sizes[:, None]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class Labeller:
    """A bidirectional LSTM with a logistic output for each block."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        inputs = 2 * VECTOR + SHAPE
        self.weights = {"names": rng.normal(0, 0.3, (1 << PATH_BITS, VECTOR)), "words": rng.normal(0, 0.03, (1 << WORD_BITS, VECTOR)), "out": rng.normal(0, 0.2, 2 * STATE), "bias": np.zeros(1)}
        for way in ("on", "back"):
            self.weights[f"{way}_in"] = rng.normal(0, inputs**-0.5, (inputs, 4 * STATE))
            self.weights[f"{way}_state"] = rng.normal(0, STATE**-0.5, (STATE, 4 * STATE))

    def _inputs(self, data: Sequences) -> np.ndarray:
        """The blocks' vectors by place and page, zero after a page's end."""
        w = self.weights
        x = np.zeros((int(data.lengths.max(initial=0)), len(data.lengths), 2 * VECTOR + SHAPE))
        x[data.places()] = np.concatenate([_means(w["names"], *data.names), _means(w["words"], *data.words), data.shape], axis=1)
        return x

    def _run(self, way: str, x: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each place, and what the way back needs. There is no state outside a page."""
        steps = range(len(x)) if way == "on" else range(len(x) - 1, -1, -1)
        states, trace = np.zeros((*x.shape[:2], STATE)), []
        h = c = np.zeros((x.shape[1], STATE))
        driven = x @ self.weights[f"{way}_in"]
        for t in steps:
            z = driven[t] + h @ self.weights[f"{way}_state"]
            gates, new = _sigmoid(z[:, : 3 * STATE]), np.tanh(z[:, 3 * STATE :])
            keep, take, show = np.split(gates, 3, axis=1)
            before, c = (h, c), (keep * c + take * new) * there[t][:, None]
            level = np.tanh(c)
            h = show * level
            states[t] = h
            trace.append((t, keep, take, show, new, level, *before))
        return states, trace

    def scores(self, data: Sequences) -> np.ndarray:
        """Probability that each block is main text."""
        if not len(data.shape):
            return np.zeros(0)
        x, at = self._inputs(data), data.places()
        there = np.arange(len(x))[:, None] < data.lengths
        states = np.concatenate([self._run(way, x, there)[0] for way in ("on", "back")], axis=2)[at]
        return _sigmoid(states @ self.weights["out"] + self.weights["bias"])

    def gradients(self, data: Sequences, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        w, x, at = self.weights, self._inputs(data), data.places()
        there = np.arange(len(x))[:, None] < data.lengths
        runs = {way: self._run(way, x, there) for way in ("on", "back")}
        states = np.concatenate([r[0] for r in runs.values()], axis=2)[at]
        error = (_sigmoid(states @ w["out"] + w["bias"]) - truth) / len(truth)
        found = {"out": states.T @ error, "bias": error.sum(keepdims=True)}
        to_inputs = np.zeros_like(x)
        for k, (way, (_, trace)) in enumerate(runs.items()):
            to_states = np.zeros((*x.shape[:2], STATE))
            to_states[at] = error[:, None] * w["out"][k * STATE : (k + 1) * STATE]
            to_gates = np.zeros((*x.shape[:2], 4 * STATE))
            of_state = np.zeros_like(w[f"{way}_state"])
            dh = dc = np.zeros((x.shape[1], STATE))
            for t, keep, take, show, new, level, h, c in reversed(trace):
                dh = dh + to_states[t]
                dc = (dc + dh * show * (1 - level**2)) * there[t][:, None]
                dz = np.concatenate([dc * c * keep * (1 - keep), dc * new * take * (1 - take), dh * level * show * (1 - show), dc * take * (1 - new**2)], axis=1)
                to_gates[t], of_state = dz, of_state + h.T @ dz
                dh, dc = dz @ w[f"{way}_state"].T, dc * keep
            found[f"{way}_state"] = of_state
            found[f"{way}_in"] = np.einsum("tbi,tbg->ig", x, to_gates, optimize=True)
            to_inputs += to_gates @ w[f"{way}_in"].T
        back = to_inputs[at]
        for name, (ids, sizes), part in (("names", data.names, back[:, :VECTOR]), ("words", data.words, back[:, VECTOR : 2 * VECTOR])):
            found[name] = np.zeros_like(w[name])
            np.add.at(found[name], ids, np.repeat(part / sizes[:, None], sizes, axis=0))
        return found


@functools.lru_cache(maxsize=2)
def fit(pages: int = PAGES, epochs: int = EPOCHS, seed: int = 1) -> Labeller:
    """A labeller that has learned from `pages` made-up pages; the same one for the same arguments."""
    rng, known, batches = random.Random(seed), {}, []
    made = sorted((page_blocks(training_page(rng)) for _ in range(pages)), key=len)
    made = [page for page in made if page]
    for first in range(0, len(made), BATCH):
        chosen = made[first : first + BATCH]
        truth = np.array([b.text.startswith(MARK) for page in chosen for b in page], float)
        batches.append((Sequences([[b._replace(text=b.text.lstrip(MARK) or "-") for b in page] for page in chosen], known), truth))
    labeller = Labeller(seed)
    first, second = ({k: np.zeros_like(v) for k, v in labeller.weights.items()} for _ in range(2))
    step, steps = 0, epochs * len(batches)
    for _ in range(epochs):
        rng.shuffle(batches)
        for data, truth in batches:
            step += 1
            rate = 0.01 * (1 - step / (steps + 1))
            for name, slope in labeller.gradients(data, truth).items():
                first[name] += 0.1 * (slope - first[name])
                second[name] += 0.01 * (slope**2 - second[name])
                labeller.weights[name] -= rate * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
    return labeller


def _labelled(labeller: Labeller, pages: Iterator[list[Block]], known: dict[str, int]) -> Iterator[str]:
    """The main text of each page; pages of like length are labelled together."""
    held, size = [], 0

    def texts():
        order = sorted(range(len(held)), key=lambda i: len(held[i]))
        found = [""] * len(held)
        for first in range(0, len(order), 256):
            some = order[first : first + 256]
            data = Sequences([held[i] for i in some], known)
            parts = np.split(labeller.scores(data) > 0.5, np.cumsum(data.lengths)[:-1])
            for i, main in zip(some, parts):
                found[i] = "\n".join(b.text for b, yes in zip(held[i], main) if yes)
        return found

    for page in pages:
        held.append(page)
        size += len(page)
        if size >= BLOCKS:
            yield from texts()
            held, size = [], 0
    yield from texts()


def main_text(pages: DataFrame, html_col: str = "html", labeller: Labeller | None = None, name: str = "main_text") -> DataFrame:
    """`pages` with a column `name` instead of `html_col`: the main text of each page.

    That is the article without menus, headers, footers, sidebars, notices, adverts, forms
    and comments, one block a line. It is empty if the page has none, or is null or empty.
    Rows that repeat get the same text; an empty table stays empty. A column that is already
    called `name` is replaced.
    """
    labeller = labeller or fit()
    others = [c for c in pages.columns if c.lower() not in (html_col.lower(), name.lower())]
    html = free_name(pages, "html")

    def extract(batches):
        known = {}
        for batch in batches:
            if len(known) > 1 << 20:
                known.clear()
            read = (page_blocks(h.as_py()) for h in batch.column(batch.num_columns - 1))
            texts = pa.array(_labelled(labeller, read, known), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=[*batch.schema.names[:-1], name])

    given = pages.select(*(F.col(f"`{c}`") for c in others), F.col(html_col).alias(html))
    schema = given.drop(html).schema.add(name, "string")
    return given.mapInArrow(extract, schema)
