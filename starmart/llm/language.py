"""Language identification by sparse multinomial logistic regression.

Texts become TF-IDF vectors of hashed character n-grams. Document frequencies are counted
over all training texts; the weights are fitted on a bounded sample of them, spread evenly
over the languages, by follow-the-regularised-leader steps with an elastic-net penalty. A
part of the sample that the weights never see sets the temperature of the probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 1 << 15
NGRAMS = 3
UNKNOWN = "und"
_MIX = [np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9)]


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's n-grams of one to three characters, and how often each occurs."""
    chars = np.frombuffer(text.lower().encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    counts, grams = np.zeros(BUCKETS, dtype=np.int64), chars * _MIX[0]
    for n in range(1, NGRAMS + 1):
        if n > 1:
            grams = (grams[:-1] ^ (grams[:-1] >> np.uint64(29))) * _MIX[n - 1] + chars[n - 1 :] * _MIX[0]
        counts += np.bincount((grams >> np.uint64(49)).astype(np.int64), minlength=BUCKETS)
    there = np.flatnonzero(counts)
    return there, counts[there]


@dataclass(frozen=True)
class Settings:
    """Sample size and penalties of the fit; the sample holds at most twice `sample_rows`."""

    sample_rows: int = 3000
    epochs: int = 3
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.001
    l2: float = 0.01


@dataclass
class LanguageModel:
    """Languages in order, idf by bucket, weights (buckets and a constant by languages), temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vector(self, there: np.ndarray, counts: np.ndarray) -> np.ndarray:
        x = (1 + np.log(counts)) * self.idf[there]
        return x / max(float(np.sqrt(x @ x)), 1e-9)

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its probability; `und` and 0 for a text without a letter."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        there, counts = ngram_counts(text)
        p = _softmax((self.vector(there, counts) @ self.weights[there] + self.weights[-1]) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(min(p[best], 1.0))


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _inverse_document_frequency(texts: DataFrame) -> np.ndarray:
    """Over all rows of a one-column table of texts."""

    def count(batches):
        seen = np.zeros(BUCKETS + 1, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen[ngram_counts(text.as_py() or "")[0]] += 1
                seen[-1] += 1
        there = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(there), pa.array(seen[there])], names=["bucket", "n"])

    rows = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    seen = np.zeros(BUCKETS + 1)
    for bucket, n in rows:
        seen[bucket] = n
    return np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1


def _sample(labelled: DataFrame, languages: dict[str, int], rows: int) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Label, buckets and counts of about `rows` texts, as many of each language as can be."""
    share = F.lit(0.0)
    for language, n in languages.items():
        share = F.when(F.col("label") == language, min(1.0, rows / len(languages) / n)).otherwise(share)
    drawn = labelled.where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < share * 1_000_003).limit(2 * rows)

    def vectors(batches):
        for batch in batches:
            found = [ngram_counts(t.as_py() or "") for t in batch.column(2)]
            there = [b.astype("<u2").tobytes() for b, _ in found]
            counts = [np.minimum(c, 65535).astype("<u2").tobytes() for _, c in found]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(there, pa.binary()), pa.array(counts, pa.binary())], names=["label", "there", "counts"])

    found = drawn.mapInArrow(vectors, "label string, there binary, counts binary").collect()
    return sorted((r.label, bytes(r.there), bytes(r.counts)) for r in found)


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang", settings: Settings = Settings()) -> LanguageModel:
    """Learns from the rows of `docs` that have a label; without any, every text is `und`.

    `id_col` only spreads the sample; neither it nor any column but the text is an input.
    """
    labelled = docs.where(F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(text_col).alias("text")
    )
    sizes = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    model = LanguageModel(sorted(sizes), np.ones(BUCKETS), np.zeros((BUCKETS + 1, len(sizes)), dtype=np.float64))
    if not sizes:
        return model
    model.idf = _inverse_document_frequency(labelled.select("text"))
    rows = []
    for label, there, counts in _sample(labelled, sizes, settings.sample_rows):
        there, counts = np.frombuffer(there, "<u2").astype(np.int64), np.frombuffer(counts, "<u2")
        if there.size:
            rows.append((model.languages.index(label), np.append(there, BUCKETS), np.append(model.vector(there, counts), 1.0)))
    order = np.random.default_rng(7).permutation(len(rows))
    held, used = [rows[i] for i in order[::5]], [rows[i] for k, i in enumerate(order) if k % 5]
    model.weights = _follow_the_leader(used, model.weights.shape, settings)
    if held:
        scores, truth = np.array([x @ model.weights[there] for _, there, x in held]), np.array([y for y, _, _ in held])
        model.temperature = _calibrated(scores, truth)
    return model


def _follow_the_leader(rows: list, shape: tuple[int, int], s: Settings) -> np.ndarray:
    """Weights after `epochs` passes of per-coordinate follow-the-regularised-leader steps."""
    z, n = np.zeros(shape), np.zeros(shape)

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - s.l1, 0) / ((s.beta + np.sqrt(n)) / s.alpha + s.l2)

    for _ in range(s.epochs):
        for label, there, x in rows:
            w = weights(z[there], n[there])
            error = _softmax(x @ w)
            error[label] -= 1
            gradient = np.outer(x, error)
            grown = n[there] + gradient**2
            z[there] += gradient - (np.sqrt(grown) - np.sqrt(n[there])) / s.alpha * w
            n[there] = grown
    return weights(z, n)


def _calibrated(scores: np.ndarray, truth: np.ndarray) -> float:
    """Temperature under which the held-out labels are most likely."""
    loss = lambda t: -np.log(np.maximum(_softmax(scores / t)[np.arange(len(truth)), truth], 1e-12)).mean()
    return float(min(np.geomspace(0.05, 20, 200), key=loss))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: doc_id, lang_pred, score (0 to 1).

    Whole texts count. A text that is null or has no letter is `und` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches):
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column(1)]
            languages, scores = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64())], names=["doc_id", "lang_pred", "score"]
            )

    schema = T.StructType(
        [T.StructField("doc_id", docs.schema[id_col].dataType), T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    )
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(label, schema)


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text", least_score: float = 0.4) -> DataFrame:
    """Rows of `docs` whose text is in one of the model's languages with at least `least_score`."""
    shared, at = docs.sparkSession.sparkContext.broadcast(model), docs.columns.index(text_col)

    def keep(batches):
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column(at)]
            yield batch.filter(pa.array([lang != UNKNOWN and score >= least_score for lang, score in found], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
