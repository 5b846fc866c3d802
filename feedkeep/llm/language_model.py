"""Language-model scoring with a log-bilinear neural model.

Spark counts all tokens. The commonest have classes of their own; the rest
share classes by their last letters, which tell much about language and use,
and inside a class a token has its smoothed frequency. Each task trains the
model on its own texts by noise-contrastive estimation, from a common start,
and the mean of all is the model. As its score is a sum over context words,
two matrix products normalise every context at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedkeep.llm import texts
from feedkeep.llm.texts import SPACED_WORD
from feedkeep.session import shared_dir

#: Classes, each with vectors: first those of single tokens, then those of equal last bytes.
CLASSES, OWN = 2048, 1024
LAST_BYTES = 3
SIZE = 16
#: Tokens whose counts every task holds; those of rarer ones are joined.
COMMON = 1 << 18
#: Noise tokens for each batch of distinct examples, and the examples in one.
NOISE, EXAMPLES = 64, 1024
RATE = 0.05
END = np.uint64(1)
#: Models that one task, or the driver, adds up.
MODELS = 16


class Vocabulary(NamedTuple):
    """Hashes of the common tokens, sorted, with class (-1: by their last bytes) and count.

    For each class, ``frequency`` and ``inside``: log10 of what the count of a
    token, plus 1, is divided by.
    """

    tokens: np.ndarray
    classes: np.ndarray
    counts: np.ndarray
    frequency: np.ndarray
    inside: np.ndarray

    @classmethod
    def of(cls, common: pa.Table, shared: pa.Table) -> Vocabulary:
        """From the common tokens, and the number and sum of all tokens of each ``ending``."""
        counts, endings = common["n"].to_numpy(), common["ending"].to_numpy()
        tokens = common["token"].to_numpy().view(np.uint64)
        first = np.lexsort((tokens, -counts))[:OWN]
        classes = np.full(len(tokens), -1, np.int32)
        classes[first] = np.arange(len(first))
        n, distinct = np.zeros(CLASSES - OWN), np.zeros(CLASSES - OWN)
        n[shared["ending"].to_numpy()], distinct[shared["ending"].to_numpy()] = shared["n"].to_numpy(), shared["distinct"].to_numpy()
        np.subtract.at(n, endings[first], counts[first])
        np.subtract.at(distinct, endings[first], 1)
        own = np.zeros(OWN)
        own[: len(first)] = counts[first]
        frequency = np.concatenate([own, n])
        order = np.argsort(tokens)
        return cls(
            tokens[order],
            classes[order],
            counts[order],
            (frequency + 1) / (frequency.sum() + CLASSES),
            np.concatenate([np.zeros(OWN), np.log10(n + distinct + 1)]),
        )

    def find(self, tokens: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class and count of each token; the count is -1 where the token is not common."""
        shared = (OWN + endings).astype(np.int32)
        if not len(self.tokens):
            return shared, np.full(len(tokens), -1)
        at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        known = self.tokens[at] == tokens
        return np.where(known & (self.classes[at] >= 0), self.classes[at], shared), np.where(known, self.counts[at], -1)


def _tokens(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Chunks of texts: number of the first, hashes of the tokens and of their last bytes, bounds; each text ends with END."""
    for chunk in texts.chunks(column):
        found = texts.words(chunk, SPACED_WORD)
        spans = texts.SpanHash(texts.BYTE_VALUES[texts.LOWER[chunk.data]])
        last = spans.of(np.maximum(found.ends - LAST_BYTES, found.starts), found.ends) % np.uint64(CLASSES - OWN)
        hashes = np.insert(spans.of(found.starts, found.ends), found.bounds[1:], END)
        yield chunk.first, hashes, np.insert(last.astype(np.int64), found.bounds[1:], 0), found.bounds + np.arange(len(found.bounds))


class Model:
    """Scores token w after tokens a, b by (before[a] * far + before[b] * near) . after[w] + bias[w]."""

    def __init__(self, frequency: np.ndarray, values: np.ndarray | None = None):
        self.frequency = frequency
        if values is None:
            start = np.random.default_rng(7).normal(0, 0.1, (2, CLASSES, SIZE))
            values = np.concatenate([start.ravel(), np.log(frequency), np.full(2 * SIZE, 0.5)])
        self.values = values.astype(np.float32)
        n = CLASSES * SIZE
        self.before, self.after = self.values[: 2 * n].reshape(2, CLASSES, SIZE)
        self.bias = self.values[2 * n : 2 * n + CLASSES]
        self.far, self.near = self.values[2 * n + CLASSES :].reshape(2, SIZE)
        self.steps = np.full(len(self.values), 1e-9, np.float32)
        self.random = np.random.default_rng(11)
        self.cumulated = np.cumsum(frequency / frequency.sum())
        self.examples = 0

    def train(self, a: np.ndarray, b: np.ndarray, w: np.ndarray, n: np.ndarray) -> None:
        """One step on examples that occurred n times: tell each true token from noise drawn by frequency."""
        z = np.minimum(np.searchsorted(self.cumulated, self.random.random(NOISE)), CLASSES - 1)
        expected = np.log(NOISE * self.frequency).astype(np.float32)
        weight = (n / n.sum()).astype(np.float32)
        context = self.before[a] * self.far + self.before[b] * self.near
        true = np.einsum("ij,ij->i", context, self.after[w]) + self.bias[w] - expected[w]
        noise = context @ self.after[z].T + self.bias[z] - expected[z]
        pull = weight / (1 + np.exp(true))
        push = -weight[:, None] / (1 + np.exp(-noise))
        slope = np.zeros_like(self.values)
        size = CLASSES * SIZE
        before, after = slope[: 2 * size].reshape(2, CLASSES, SIZE)
        toward = pull[:, None] * self.after[w] + push @ self.after[z]
        np.add.at(before, a, toward * self.far)
        np.add.at(before, b, toward * self.near)
        np.add.at(after, w, pull[:, None] * context)
        np.add.at(after, z, push.T @ context)
        np.add.at(slope[2 * size :], w, pull)
        np.add.at(slope[2 * size :], z, push.sum(axis=0))
        slope[-2 * SIZE : -SIZE] = (toward * self.before[a]).sum(axis=0)
        slope[-SIZE:] = (toward * self.before[b]).sum(axis=0)
        self.steps += slope * slope
        self.values += RATE * slope / np.sqrt(self.steps)
        self.examples += int(n.sum())

    def learn(self, classes: np.ndarray, bounds: np.ndarray) -> None:
        """Train on all tokens of some texts, equal examples together."""
        a, b = _contexts(classes, bounds)
        codes, counts = np.unique((a.astype(np.int64) * CLASSES + b) * CLASSES + classes, return_counts=True)
        order = self.random.permutation(len(codes))
        for at in range(0, len(order), EXAMPLES):
            part = order[at : at + EXAMPLES]
            code = codes[part]
            self.train(code // CLASSES**2, code // CLASSES % CLASSES, code % CLASSES, counts[part])

    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores of each token after each farther and each nearer word, and the log of each context's sum."""
        far = (self.before * self.far) @ self.after.T
        near = (self.before * self.near) @ self.after.T + self.bias
        far -= far.max(axis=1, keepdims=True)
        near -= near.max(axis=1, keepdims=True)
        return far, near, np.log(np.exp(far) @ np.exp(near).T + 1e-37)


def _contexts(classes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The classes two and one before each token; before a text stands its end."""
    end = classes[bounds[1] - 1]
    b = np.append(end, classes[:-1])
    a = np.append(end, b[:-1])
    b[bounds[:-1]] = end
    a[bounds[:-1]] = end
    return a, b


@lru_cache(maxsize=1)
def _tables(values: bytes, frequency: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return Model(np.frombuffer(frequency), np.frombuffer(values, np.float32).copy()).tables()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, tokens, endings, _ in _tokens(batch.column(0)):
            found, first, n = np.unique(tokens, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(endings[first]), pa.array(n)], ["token", "ending", "n"])


def _common(counts: DataFrame) -> pa.Table:
    """The commonest tokens, COMMON at most: those above a count that few enough reach."""
    size = F.floor(F.log2("n") * 8).alias("size")
    reached, least = 0, 0
    for bin_ in sorted(counts.groupBy(size).count().collect(), reverse=True):  # some hundred sizes
        reached += bin_["count"]
        if reached > COMMON:
            least = bin_["size"] + 1
            break
    return counts.where(size >= least).toArrow()


def _mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The weighted mean of all models of a task."""
    weight, total = 0.0, np.zeros(0)
    for batch in batches:
        for part, numbers in zip(*(batch.column(i).to_pylist() for i in (0, 1))):
            values = part * np.frombuffer(numbers, np.float32).astype(float)
            weight, total = weight + part, total + values if len(total) else values
    if weight:
        yield pa.RecordBatch.from_arrays([pa.array([weight]), pa.array([(total / weight).astype(np.float32).tobytes()])], ["weight", "numbers"])


def _train(learned: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """The mean of the models that the tasks train, each weighted by its examples."""
    shared = learned.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Vocabulary(*shared.value)
        model = Model(own.frequency)
        for batch in batches:
            parts = [(own.find(tokens, endings)[0], bounds) for _, tokens, endings, bounds in _tokens(batch.column(0))]
            if parts:
                starts = np.cumsum([0, *(len(c) for c, _ in parts)])
                bounds = np.concatenate([[0], *(b[1:] + at for (_, b), at in zip(parts, starts))])
                model.learn(np.concatenate([c for c, _ in parts]), bounds)
        if model.examples:
            yield pa.RecordBatch.from_arrays([pa.array([float(model.examples)]), pa.array([model.values.tobytes()])], ["weight", "numbers"])

    columns = "weight double, numbers binary"
    models = learned.mapInArrow(train, columns).checkpoint()
    while (n := models.count()) > MODELS:
        models = models.repartition(-(-n // MODELS)).mapInArrow(_mean, columns).checkpoint()
    merged = list(_mean(iter(models.toArrow().to_batches())))
    return np.frombuffer(merged[0]["numbers"][0].as_py(), np.float32) if merged else Model(vocabulary.frequency).values


def held_out(id_: Column) -> Column:
    """A fixed seventh of the ids, by checksum."""
    return F.crc32(F.encode(F.coalesce(id_.cast("string"), F.lit("")), "UTF-8")) % 7 == 2


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a model that learns from all texts but those held out.

    Returns the id, ``held_out``, ``n_tokens`` (words without regard to A-Z
    or a-z, and one end), ``n_known`` (tokens that occur in training),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed
    frequencies) and ``score`` (by the model). A null text is empty and has
    only its end; a null id counts as an empty one. Repeated rows are texts
    of their own. Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    learned = chosen.where(~held_out(F.col("id"))).select("text")
    counts = learned.mapInArrow(_count, "token long, ending long, n long").groupBy("token", "ending").agg(F.sum("n").alias("n")).checkpoint()
    by_ending = counts.groupBy("ending").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct")).toArrow()
    total, distinct = (int(np.sum(by_ending[name].to_numpy())) for name in ("n", "distinct"))
    vocabulary = Vocabulary.of(_common(counts), by_ending)
    values = _train(learned, vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((tuple(vocabulary), values.tobytes()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, numbers = shared.value
        own = Vocabulary(*parts)
        far, near, sums = _tables(numbers, own.frequency.tobytes())
        for batch in batches:
            for first, tokens, endings, bounds in _tokens(batch.column(2)):
                classes, known = own.find(tokens, endings)
                a, b = _contexts(classes, bounds)
                scores = (far[a, classes].astype(float) + near[b, classes] - sums[a, b]) / np.log(10)
                frequency = np.log10(np.maximum(known, 0) + 1)
                scores += (classes >= OWN) * (frequency - own.inside[classes])
                rare = known < 0
                offsets = np.append(0, np.cumsum(rare))[bounds].astype(np.int32)
                sum_of = lambda x: np.add.reduceat(x, bounds[:-1])
                columns = [batch.column(i).slice(first, len(bounds) - 1) for i in (0, 1)]
                columns += [pa.array(x) for x in (np.diff(bounds), sum_of((~rare).astype(np.int64)), sum_of(frequency), sum_of(scores))]
                columns.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens[rare].view(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, ["id", "row", "n_tokens", "n_known", "frequency", "score", "rare"])

    kind = chosen.schema["id"].dataType.simpleString()
    numbered = chosen.select("id", F.monotonically_increasing_id().alias("row"), "text")
    scored = numbered.mapInArrow(
        score, f"id {kind}, row long, n_tokens long, n_known long, frequency double, score double, rare array<long>"
    ).checkpoint()
    rare = (
        scored.select("row", F.explode("rare").alias("token"))
        .join(counts.select("token", "n"), "token")
        .groupBy("row")
        .agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("added"))
    )
    more, added = F.coalesce("more", F.lit(0)), F.coalesce("added", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        F.col("id").alias(id_col),
        held_out(F.col("id")).alias("held_out"),
        "n_tokens",
        (F.col("n_known") + more).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("frequency") + added - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("score") + added).alias("score"),
    )
