"""Score documents for quality with random-indexing word vectors and a small neural network."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.common import checkpointed, map_batches, shuffle_partitions, stored, text_bytes
from tickflow.tables import read_table

#: Length of a word vector.
WIDTH = 48
#: Words on either side whose index vectors make up a word's vector.
CONTEXT = 2
#: Words as frequent as one in this many have a vector of their own; the others share those of their shapes.
VOCABULARY = 100_000
#: Rows whose sums go through Spark together.
SLICE = 256
#: Letters, digits and their case, for words that the vocabulary lacks.
SHAPES = bytes(
    65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else 48 if 48 <= b <= 57 else b for b in range(256)
)
RUNS = regex.compile(rb"(.)\1+", regex.DOTALL)


class Vocabulary(dict):
    """Row of each word's vector; a word outside the vocabulary takes one of the rows for its shape."""

    def __init__(self, words: list[bytes], shape_rows: int = 512):
        super().__init__({word: row for row, word in enumerate(words)})
        self.words, self.shape_rows = words, shape_rows
        self.rows = len(words) + shape_rows

    def __reduce__(self):
        return Vocabulary, (self.words, self.shape_rows)

    def __missing__(self, word: bytes) -> int:
        shape = RUNS.sub(rb"\1", word.translate(SHAPES)) if len(word) > 1 else word.translate(SHAPES)
        row = len(self.words) + crc32(shape) % self.shape_rows
        if len(self) < len(self.words) + 400_000 and len(word) < 100:
            self[word] = row
        return row

    def row_numbers(self, text: bytes) -> np.ndarray:
        words = text.split()
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def index_vectors(rows: int, seed: int = 0) -> np.ndarray:
    """Sparse random vectors of a few ones and minus ones, nearly orthogonal to each other."""
    random = np.random.default_rng(seed)
    return random.choice(np.array([-1, 0, 1], np.int8), (rows, WIDTH), p=[0.1, 0.8, 0.1])


def context_sums(documents: list[np.ndarray], index: np.ndarray, sums: np.ndarray) -> None:
    """Add to each word's row the index vectors of itself and its neighbours in the same document.

    The last row of ``index`` is zero; it stands between documents.
    """
    gap = np.full(CONTEXT, len(index) - 1)
    numbers = np.concatenate([part for numbers in documents for part in (numbers, gap)])
    own = index[numbers]
    around = own.copy()
    for distance in range(1, CONTEXT + 1):
        around[distance:] += own[:-distance]
        around[:-distance] += own[distance:]
    order = np.argsort(numbers, kind="stable")
    rows, starts = np.unique(numbers[order], return_index=True)
    sums[rows] += np.add.reduceat(around[order], starts, dtype=np.int32)


def pooled(numbers: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """A document's features: mean word vector, the mean's length, share of different words."""
    counts = np.bincount(numbers, minlength=len(vectors)) if len(numbers) > len(vectors) else None
    if counts is None:
        total, different = vectors[numbers].sum(0), len(np.unique(numbers))
    else:
        total, different = counts.astype(np.float32) @ vectors, np.count_nonzero(counts)
    n = max(1, len(numbers))
    mean = total / n
    return np.concatenate([mean, [np.linalg.norm(mean), different / min(n, len(vectors)), np.log1p(n) / 10]])


@dataclass
class Network:
    """Two layers on standardised inputs; ``temperature`` divides the logit."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray] = field(default_factory=list)
    temperature: float = 1.0

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((x - self.mean) / self.scale @ w1 + b1) @ w2 + b2

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -40, 40)))


def train_network(x: np.ndarray, y: np.ndarray, hidden: int = 24, steps: int = 400, seed: int = 0) -> Network:
    """Fit on four fifths of the rows by Adam and the temperature on the rest."""
    random = np.random.default_rng(seed)
    rest = random.random(len(x)) < 0.2 if len(x) >= 50 else np.zeros(len(x), bool)
    net = Network(x.mean(0), x.std(0) + 1e-3)
    net.weights = [
        random.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
        random.normal(0, hidden**-0.5, hidden), np.zeros(1),
    ]
    inputs, target = (x[~rest] - net.mean) / net.scale, y[~rest]
    first, second = ([np.zeros_like(w) for w in net.weights] for _ in range(2))
    for step in range(1, steps + 1):
        w1, b1, w2, b2 = net.weights
        inner = np.tanh(inputs @ w1 + b1)
        error = (1 / (1 + np.exp(-np.clip(inner @ w2 + b2, -40, 40))) - target) / len(target)
        back = np.outer(error, w2) * (1 - inner**2)
        slopes = [inputs.T @ back + 1e-4 * w1, back.sum(0), inner.T @ error + 1e-4 * w2, error.sum(keepdims=True)]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            moved = first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
            net.weights[i] = net.weights[i] - 0.01 * moved
    if rest.any():
        logit = net.logits(x[rest])
        choices = np.geomspace(0.25, 8, 60)
        loss = [np.logaddexp(0, np.where(y[rest] > 0, -logit, logit) / t).mean() for t in choices]
        net.temperature = float(choices[int(np.argmin(loss))])
    return net


@dataclass
class QualityModel:
    vocabulary: Vocabulary
    vectors: np.ndarray
    network: Network | None

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability of label 1 for each text; 0.5 from a model that saw no labels."""
        if self.network is None or not texts:
            return np.full(len(texts), 0.5)
        return self.network.probabilities(
            np.array([pooled(self.vocabulary.row_numbers(text), self.vectors) for text in texts])
        )


def frequent_words(docs: DataFrame, *, text: str = "text") -> list[bytes]:
    """The words that make up at least one part in ``VOCABULARY`` of all documents' words, five times at least."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            columns = [pa.array([None, *counts], pa.binary()), pa.array([counts.total(), *counts.values()], pa.int64())]
            return pa.RecordBatch.from_arrays(columns, names=["word", "n"])

        counts: Counter = Counter()
        for batch in batches:
            for words in text_bytes(batch.column(0)):
                counts.update(words.split())
                if len(counts) > 200_000:
                    yield flush()
                    counts.clear()
        yield flush()

    counts = map_batches(docs.select(F.col(text).cast("string")), count, "word binary, n long")
    # The row without a word counts them all.
    counts = stored(counts.groupBy("word").agg(F.sum("n").alias("n")).where("n >= 5 or word is null"), "word-counts")
    total = counts.where("word is null").agg(F.coalesce(F.max("n"), F.lit(0))).first()[0]
    # At most VOCABULARY words can each make up one part in VOCABULARY.
    top = counts.where("word is not null").where(F.col("n") * VOCABULARY >= total)
    return [bytes(row.word) for row in top.orderBy(F.desc("n"), "word").collect()]


def word_vectors(docs: DataFrame, vocabulary: Vocabulary, *, text: str = "text", seed: int = 0) -> np.ndarray:
    """A vector of length 1 for each row of the vocabulary, from the contexts of its words in all documents.

    Tasks add up their own documents; their sums are then added slice by slice, each read as a stream.
    """
    index = np.concatenate([index_vectors(vocabulary.rows, seed), np.zeros((1, WIDTH), np.int8)])
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, index))
    schema = "slice int, sums binary"

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, vectors = shared.value
        sums, waiting, size = np.zeros(vectors.shape, np.int32), [], 0
        for batch in batches:
            for words in text_bytes(batch.column(0)):
                waiting.append(known.row_numbers(words))
                size += len(waiting[-1])
                if size > 50_000:
                    context_sums(waiting, vectors, sums)
                    waiting, size = [], 0
        if waiting:
            context_sums(waiting, vectors, sums)
        for start in range(0, len(sums), SLICE):
            if sums[start : start + SLICE].any():
                yield _slice(start, sums[start : start + SLICE])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, sums in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                totals[start] = totals.get(start, 0) + np.frombuffer(sums, np.int64)
        for start, sums in totals.items():
            yield _slice(start, sums)

    parts = map_batches(docs.select(F.col(text).cast("string")), sum_contexts, schema)
    parts = map_batches(parts.repartition(shuffle_partitions(docs.sparkSession), "slice"), add_up, schema)
    vectors = np.zeros((len(index), WIDTH))
    for row in parts.toLocalIterator():
        some = np.frombuffer(row.sums, np.int64).reshape(-1, WIDTH)
        vectors[row.slice : row.slice + len(some)] = some
    shared.unpersist()
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6))[:-1].astype(np.float32)


def _slice(start: int, sums: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array([start], pa.int32()), pa.array([sums.astype(np.int64).tobytes()], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["slice", "sums"])


def fit_quality_model(docs: DataFrame, labels: DataFrame, *, max_rows: int = 6_000, seed: int = 0) -> QualityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0 or 1).

    Words are counted and their vectors learned over all of ``docs``; the network is trained on about
    ``max_rows`` labelled documents at most, chosen by a hash of their id.  Rows with a null id or
    label are left out, of repeated labels the larger counts, and without any label the model scores
    every text 0.5.
    """
    known = labels.where("doc_id is not null and quality is not null")
    share = max_rows / max(1, known.count())
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / F.lit(float(2**53))
    chosen = known.where(chance < share).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    # The chosen labels are bounded by max_rows, so they can go to every executor.
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")
    sample = checkpointed(rows).repartition(4)
    vocabulary = Vocabulary(frequent_words(docs))
    vectors = word_vectors(docs, vocabulary, seed=seed)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [pooled(vocabulary.row_numbers(t), vectors).tolist() for t in text_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(features, pa.list_(pa.float64())), batch.column("quality").cast(pa.int32())],
                names=["features", "quality"],
            )

    train = sorted(map(tuple, map_batches(sample, pool, "features array<double>, quality int").collect()))
    if len({label for _, label in train}) < 2:
        return QualityModel(vocabulary, vectors, None)
    x, y = np.array([f for f, _ in train]), np.array([label for _, label in train], float)
    return QualityModel(vocabulary, vectors, train_network(x, y, seed=seed))


def with_quality_score(
    docs: DataFrame, model: QualityModel, *, text: str = "text", column: str = "score", keep: list[str] | None = None
) -> DataFrame:
    """``docs`` (or only its columns ``keep``) with the model's probability in ``column``.

    A null text scores as an empty one; an existing column of that name is replaced.
    """
    kept = [c for c in (docs.columns if keep is None else keep) if c != column]
    schema = docs.select(*kept).schema.add(column, "double")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    # A text that is kept anyway goes to Python once.
    own = text in kept and docs.schema[text].dataType.simpleString() == "string"
    sent = docs.select(*kept) if own else docs.select(*kept, F.col(text).cast("string").alias("__text"))
    place = kept.index(text) if own else len(kept)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(shared.value.scores(text_bytes(batch.column(place))))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], scores], names=[*kept, column])

    return map_batches(sent, score, schema)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learned without the fifth of the labels that is held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scored = with_quality_score(docs, fit_quality_model(docs, labels), keep=["doc_id"])
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
