"""Language identification by averaged subword embeddings.

A text is the average of the embeddings of its one- to three-character
sequences, found by hash; a linear layer and softmax turn it into a
probability for each language. Both layers are trained together by stochastic
gradient descent on a bounded sample of labelled texts. A part of the sample
that training doesn't see sets how sharp the probabilities are and below which
one a text is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.shared import pieces, unused

#: Distinct labelled texts of each language that training uses, about.
SAMPLE_TEXTS = 1500

#: A text is rejected if at most this share of known texts has so low a probability for its likeliest language.
REJECTED_SHARE = 0.001

UNKNOWN = "und"
BUCKETS = 1 << 16
_LETTER = regex.compile(r"\p{L}")
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_NOT_LETTERS = {code: " " for code in range(128) if not chr(code).isalpha()}


def _subwords(text: str) -> Iterator[np.ndarray]:
    """Buckets of all subwords, in parts for very long texts."""
    letters = text.lower().translate(_NOT_LETTERS)
    for start in range(0, len(letters), 1 << 18):
        part = f" {letters[start : start + (1 << 18)]} "
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32)
        total = np.zeros(len(codes), np.uint32)
        for size, factor in enumerate(_FACTORS):
            total = total[: len(codes) - size] * np.uint32(31) + codes[size:] * factor
            mixed = (total ^ total >> np.uint32(15)) * _FACTORS[0]
            yield mixed >> np.uint32(16)


@dataclass
class LanguageModel:
    languages: list[str]
    #: For each bucket, what it adds to each language.
    weights: np.ndarray
    offset: np.ndarray
    #: Texts of a lower probability are rejected.
    least: float

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.languages or not _LETTER.search(text):
            return UNKNOWN, 0.0
        total, count = np.zeros(len(self.languages)), 0
        for buckets in _subwords(text):
            total += self.weights[buckets].sum(0, dtype=np.float64)
            count += len(buckets)
        chances = _softmax(total / count + self.offset)
        return self.languages[int(chances.argmax())], float(chances.max())


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(-1, keepdims=True))
    return x / x.sum(-1, keepdims=True)


def _sample(labelled: DataFrame, per_language: int) -> list:
    """Subword shares of about ``per_language`` distinct texts of each language, chosen by a hash of the text."""
    distinct = F.approx_count_distinct(F.xxhash64("text"))
    counts = {row[0]: max(1, row[1]) for row in labelled.groupBy("lang").agg(distinct).collect()}
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))]) if counts else None
    if share is None:
        return []
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) <= share[F.col("lang")] * 1_000_003)
    chosen = chosen.dropDuplicates(["text", "lang"])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = []
            for text in batch.column(0).to_pylist():
                counts = sum(np.bincount(buckets, minlength=BUCKETS) for buckets in _subwords(text))
                buckets = np.flatnonzero(counts)
                found.append((buckets.astype(np.int32), (counts[buckets] / counts.sum()).astype(np.float32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array([b for b, _ in found], pa.list_(pa.int32())), pa.array([w for _, w in found], pa.list_(pa.float32()))],
                ["lang", "buckets", "shares"],
            )

    table = chosen.select("text", "lang").mapInArrow(features, "lang string, buckets array<int>, shares array<float>").toArrow()
    return sorted(
        ((lang.as_py(), b.values.to_numpy(), w.values.to_numpy()) for lang, b, w in zip(*table.combine_chunks().columns)),
        key=lambda row: (row[0], row[1].tobytes(), row[2].tobytes()),
    )


def train(
    docs: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    sample_texts: int = SAMPLE_TEXTS,
    size: int = 16,
    epochs: int = 8,
) -> LanguageModel:
    """Fit on ``docs``, of which texts without letters or language are left out. With none left, all texts are rejected."""
    labelled = docs.select(F.col(text_column).alias("text"), F.col(language_column).cast("string").alias("lang"))
    rows = _sample(labelled.where(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull()), sample_texts)
    languages = sorted({lang for lang, _, _ in rows})
    if not rows:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 1.0)
    random = np.random.default_rng(7)
    order = random.permutation(len(rows))
    held, used = (order[: len(rows) // 5], order[len(rows) // 5 :]) if len(rows) >= 50 else (order, order)
    embedding = random.standard_normal((BUCKETS, size)).astype(np.float32) / size
    layer, offset = np.zeros((size, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    number = {lang: i for i, lang in enumerate(languages)}
    steps = epochs * len(used)
    for step in range(steps):
        if step % len(used) == 0:
            random.shuffle(used)
        lang, buckets, shares = rows[used[step % len(used)]]
        rate = 0.2 * (1 - step / steps)
        hidden = shares @ embedding[buckets]
        error = _softmax(hidden @ layer + offset)
        error[number[lang]] -= 1
        back = layer @ error
        layer -= rate * np.outer(hidden, error)
        offset -= 0.1 * rate * error
        embedding[buckets] -= rate / (shares @ shares) * shares[:, None] * back
    weights = embedding @ layer
    scores = np.array([rows[i][2] @ weights[rows[i][1]] + offset for i in held])
    truth = np.array([number[rows[i][0]] for i in held])
    sharpness = min(
        np.geomspace(0.05, 20, 60), key=lambda s: -np.log(_softmax(scores * s)[np.arange(len(truth)), truth] + 1e-12).mean()
    )
    least = min(0.5, float(np.quantile(_softmax(scores * sharpness).max(1), REJECTED_SHARE)))
    return LanguageModel(languages, (weights * sharpness).astype(np.float32), offset * sharpness, least)


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang`` and ``score``, its probability. Null and texts without letters are ``und`` with score 0."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def language(texts: pa.Array) -> pa.Array:
        found = [shared.value.predict(x) for part in pieces([texts]) for x in part.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([lang for lang, _ in found], pa.string()), pa.array([score for _, score in found], pa.float64())], ["lang", "score"]
        )

    return language(text)


def drop_unknown(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """The documents whose language the model knows well enough, with all their columns."""
    found = unused(docs, "found_language")
    known = (F.col(found)["lang"] != UNKNOWN) & (F.col(found)["score"] >= model.least)
    return docs.withColumn(found, identify(F.col(text_column), model)).where(known).drop(found)
