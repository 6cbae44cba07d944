"""Language identification: averaged embeddings of hashed subwords under a linear softmax.

The model is small enough to send with every task. It is trained by stochastic gradient descent on a
bounded sample of labelled texts; others of the sample set the scale of its scores. How sure the model is
says nothing about texts in none of its languages, so these are told by how common their subwords are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm._common import read_table

BUCKETS = 1 << 15
DIMENSIONS = 16
SUBWORD_BYTES = (2, 3, 4)
#: Bound of the training sample: texts a language, and characters a text (longer ones are not sampled).
SAMPLE_TEXTS = 500
SAMPLE_CHARS = 5_000
UNKNOWN = "und"


def subwords(text: str) -> np.ndarray:
    """Buckets of all runs of 2 to 4 bytes within the text's words, the space before and after a word included."""
    raw = np.frombuffer(b" " + text.lower().encode() + b" ", dtype=np.uint8).astype(np.uint32)
    raw[raw < 48] = 32  # ASCII punctuation up to the digits ends a word like a space
    inner = np.concatenate([[0], np.cumsum(raw == 32)])
    found, mixed = [], raw.copy()
    for size in range(2, max(SUBWORD_BYTES) + 1):
        mixed = mixed[:-1] * np.uint32(0x01000193) ^ raw[size - 1 :]
        if size in SUBWORD_BYTES and len(mixed):
            spaces_within = inner[size - 1 : len(raw)] - inner[1 : len(raw) - size + 2]
            hashed = (mixed * np.uint32(0x9E3779B1)) >> np.uint32(17)
            found.append(hashed[spaces_within == 0])
    return np.concatenate(found)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    bucket_scores: np.ndarray  # (buckets, languages): each subword's embedding times the softmax weights
    bucket_familiarity: np.ndarray  # (buckets, languages): log of how much more common a subword is than on average
    scale: float
    least_familiarity: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The likeliest language, its probability, and whether the text is like those of any learnt language.

        ``und``, 0 and false for a text that is null or has no letter.
        """
        if text is None or not any(map(str.isalpha, text)) or self.languages == [UNKNOWN]:
            return UNKNOWN, 0.0, False
        found = subwords(text)
        probabilities = _softmax(self.bucket_scores[found].mean(axis=0, dtype=np.float64) * self.scale)
        best = int(probabilities.argmax())
        familiarity = self.bucket_familiarity[found].mean(axis=0, dtype=np.float64).max()
        return self.languages[best], float(probabilities[best]), bool(familiarity >= self.least_familiarity)


def fit(texts: list[str], labels: list[str], epochs: int = 12, rate: float = 20.0, seed: int = 1) -> LanguageModel:
    """Train on four of five texts; the fifth sets the scale of the scores and the least familiarity accepted."""
    if not texts:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1), dtype=np.float32), np.zeros((BUCKETS, 1), dtype=np.float32), 1.0, 0.0)
    rng, languages = np.random.default_rng(seed), sorted(set(labels))
    wanted = np.searchsorted(languages, labels)
    features = [np.unique(subwords(text), return_counts=True) for text in texts]
    held = rng.permutation(len(texts))[: len(texts) // 5]
    training = np.setdiff1d(np.arange(len(texts)), held)
    embeddings = rng.normal(0, DIMENSIONS**-0.5, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = np.zeros((DIMENSIONS, len(languages)), dtype=np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for n in rng.permutation(training):
            buckets, counts = features[n]
            share = (counts / counts.sum()).astype(np.float32)
            mean = share @ embeddings[buckets]
            wrong = _softmax(mean @ weights)
            wrong[wanted[n]] -= 1
            back = weights @ wrong
            weights -= step * 0.1 * np.outer(mean, wrong)
            embeddings[buckets] -= step * share[:, None] * back
    scores = embeddings @ weights
    held = held if len(held) else training
    outputs = np.stack([(counts / counts.sum()) @ scores[buckets] for buckets, counts in (features[n] for n in held)])
    scales = 2.0 ** np.arange(-4, 7, 0.5)
    losses = [-np.log(np.maximum(_softmax(outputs * s)[np.arange(len(held)), wanted[held]], 1e-9)).mean() for s in scales]
    scale = float(scales[int(np.argmin(losses))])
    common = np.zeros((BUCKETS, len(languages)))
    for n in training:
        buckets, counts = features[n]
        common[buckets, wanted[n]] += counts / counts.sum()
    familiarity = np.log((common * BUCKETS + 1) / (common.sum(axis=0) + 1)).astype(np.float32)
    lettered = [n for n in held if any(map(str.isalpha, texts[n]))]
    return LanguageModel(languages, scores, familiarity, scale, _least_familiarity([texts[n] for n in lettered], wanted[lettered], familiarity, rng))


def _least_familiarity(texts: list[str], wanted: np.ndarray, familiarity: np.ndarray, rng: np.random.Generator) -> float:
    """What nearly all texts reach, and nearly none in an unlearnt language if the two can be told apart.

    For the latter stand the same texts, as seen by the other languages alone and with their letters exchanged.
    """
    if not texts:
        return 0.0
    known, unknown = [], []
    for text, own in zip(texts, wanted):
        by_language = familiarity[subwords(text)].mean(axis=0, dtype=np.float64)
        known.append(by_language.max())
        unknown += [np.delete(by_language, own).max()] if len(by_language) > 1 else []
        letters = sorted(set(filter(str.isalpha, text.lower())))
        exchanged = text.lower().translate(dict(zip(map(ord, letters), rng.permutation(letters).tolist())))
        unknown.append(familiarity[subwords(exchanged)].mean(axis=0, dtype=np.float64).max())
    lowest = np.quantile(known, 0.005)
    return float(min(lowest, (lowest + np.quantile(unknown, 0.99)) / 2))


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def train(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang") -> LanguageModel:
    """Fit a model on up to about ``SAMPLE_TEXTS`` rows a language, drawn by a hash of their id.

    Of longer texts a stretch of ``SAMPLE_CHARS`` characters is learnt, anywhere in the text, so a language with long
    texts alone is learnt too. Rows without text or label teach nothing. The id only draws the sample.
    """
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(label_column).alias("label")).where("text IS NOT NULL AND label IS NOT NULL")
    draw = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    chosen = F.lit(False)
    for label, n in rows.groupBy("label").count().collect():
        chosen |= (F.col("label") == label) & (draw < int(min(1, SAMPLE_TEXTS / n) * (1 << 30)))
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1) + 1
    stretch = F.substr("text", start.cast("int"), F.lit(SAMPLE_CHARS)).alias("text")
    sample = rows.where(chosen).select("id", stretch, "label").orderBy(draw, "text").limit(2 * SAMPLE_TEXTS * 64).select("text", "label").toPandas()
    return fit(sample["text"].tolist(), sample["label"].tolist())


def predicted(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred``, ``score`` and ``accepted`` for a text column; whole texts are read.

    ``accepted`` is false for ``und`` and for texts unlike those of all learnt languages.
    """

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def of_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(text) for text in texts], columns=["lang_pred", "score", "accepted"])

    return of_batches(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: a quarter of all, by checksum of the id."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language, score and acceptance of every document, learnt from the labels of three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predicted(F.col("text"), model).alias("found"))
    return rows.select("doc_id", "held_out", "found.*")
