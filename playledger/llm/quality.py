"""Document quality from text statistics, with a kernel machine that scales.

Each text becomes a few statistics: how it is composed of letters, capitals,
digits and symbols, how long its words and lines are, how often words repeat.
Random Fourier features of these approximate a Gaussian kernel; the normal
equations of ridge regression on them are summed by partition, solved once, and
the scores calibrated by isotonic regression on labelled rows kept apart.

Null and empty texts have statistics of their own (all zero) and are scored
like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.tables import bounded_sample, crc_fold, keep, read_table
from playledger.llm.words import find_words, slices, text_bytes

MOST_LABELLED = 100_000
FEATURES = 160
WIDTH = 4.0
RIDGE = 1e-3

_CLASSES = np.full(256, 5)  # symbols and control characters
_CLASSES[[*b" \t\v\f\r"]] = 0
_CLASSES[[*range(97, 123), *range(128, 256)]] = 1
_CLASSES[65:91] = 2
_CLASSES[48:58] = 3
_CLASSES[[*b".,;:!?'\"()-"]] = 4
_CLASSES[10] = 6


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics for each text."""
    words = find_words(texts, fold=True)
    bounds, offsets, count = words.bounds(), words.offsets, len(texts)
    n_words, n_bytes = np.diff(bounds), np.diff(offsets)
    kinds = _CLASSES[text_bytes(texts)[0]]
    text_of = np.repeat(np.arange(count), n_bytes)
    shares = np.bincount(text_of * 7 + kinds, minlength=7 * count).reshape(count, 7).astype(float)
    lines = shares[:, 6] + (n_bytes > 0)
    some, any_words = np.maximum(n_bytes, 1)[:, None], np.maximum(n_words, 1)

    def per_text(flags: np.ndarray, text: np.ndarray) -> np.ndarray:
        return np.bincount(text[flags], minlength=count) / any_words

    letters = np.r_[0, np.cumsum((kinds == 1) | (kinds == 2))]
    capitals = np.r_[0, np.cumsum(kinds == 2)]
    symbols = np.r_[0, np.cumsum(kinds == 5)]
    size = words.end - words.start
    order = np.lexsort((words.names, words.text))
    names, text = words.names[order], words.text[order]
    new = np.r_[True, (names[1:] != names[:-1]) | (text[1:] != text[:-1])] if len(names) else np.zeros(0, bool)
    edges = np.r_[np.flatnonzero(new), len(names)]
    most = np.zeros(count)
    np.maximum.at(most, text[new], np.diff(edges))
    repeated = np.r_[False, (words.names[1:] == words.names[:-1]) & (words.text[1:] == words.text[:-1])] if len(names) else new
    lengths = np.bincount(words.text, size, minlength=count) / any_words
    squares = np.bincount(words.text, size.astype(float) ** 2, minlength=count) / any_words
    return np.column_stack([
        shares[:, :6] / some,
        np.log1p(n_words), np.log1p(lines), np.log1p(n_words / np.maximum(lines, 1)), np.log1p(lengths), np.sqrt(np.maximum(squares - lengths**2, 0)) / 10,
        per_text(letters[words.end] == letters[words.start], words.text),
        per_text(capitals[words.end] - capitals[words.start] > 1, words.text),
        per_text(symbols[words.end] > symbols[words.start], words.text),
        per_text(new, text) * np.log1p(n_words), most / any_words, per_text(repeated, words.text),
    ])


@dataclass
class QualityModel:
    """Scaling, random directions, ridge weights, and the calibration's steps."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray | None = None
    raw: np.ndarray | None = None
    calibrated: np.ndarray | None = None

    def features(self, given: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(11)
        directions = random.normal(size=(given.shape[1], FEATURES // 2)) / WIDTH
        scaled = np.clip((given - self.mean) / self.spread, -8, 8)
        return np.column_stack([np.cos(scaled @ directions), np.sin(scaled @ directions), scaled / 8, np.ones(len(given))])

    def ridge(self, given: np.ndarray) -> np.ndarray:
        return self.features(given) @ self.weights

    def score(self, given: np.ndarray) -> np.ndarray:
        return np.interp(self.ridge(given), self.raw, self.calibrated)


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best rising steps through (x, y), as one point for each step."""
    blocks: list[list[float]] = []  # sum of x, sum of y, count
    for a, b in sorted(zip(x.tolist(), y.tolist())):
        blocks.append([a, b, 1.0])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            last = blocks.pop()
            blocks[-1] = [p + q for p, q in zip(blocks[-1], last)]
    steps = np.array(blocks)
    # A step's mean is drawn a little to the middle, as if it held one more row of each kind in a thousand.
    return steps[:, 0] / steps[:, 2], (steps[:, 1] + 0.5e-1) / (steps[:, 2] + 1e-1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        values = statistics(batch.column("text"))
        listed = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), listed], names=["doc_id", "given"])


def _equations(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[pa.RecordBatch]:
    """This partition's share of the normal equations, entry by entry."""
    total = 0
    for batch in batches:
        if batch.num_rows:
            rows = np.column_stack([model.features(_matrix(batch.column("given"))), batch.column("label").to_numpy().astype(float)])
            total = total + rows.T @ rows
    if np.ndim(total):
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["entry", "value"])


def fit_quality(labelled: DataFrame) -> QualityModel | None:
    """Fit on rows of ``doc_id``, ``given`` and ``label``; a fifth of them calibrates. None without both labels."""
    apart = F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(5)) == 0
    fitting = labelled.filter(~apart)
    moments = fitting.select(F.posexplode("given").alias("at", "value")).groupBy("at").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("spread")).orderBy("at").toPandas()
    checks = labelled.filter(apart).select("given", "label").toArrow()
    if not len(moments) or not checks.num_rows or labelled.select("label").distinct().count() < 2:
        return None
    model = QualityModel(moments["mean"].to_numpy(), np.maximum(moments["spread"].to_numpy(), 1e-6))
    sums = fitting.select("given", "label").mapInArrow(lambda batches: _equations(batches, model), "entry long, value double").groupBy("entry").agg(F.sum("value").alias("value")).toArrow()
    system = np.zeros(sums.num_rows)
    system[sums.column("entry").to_numpy()] = sums.column("value").to_numpy()
    system = system.reshape(int(np.sqrt(len(system))), -1)
    size = len(system) - 1
    model.weights = np.linalg.solve(system[:size, :size] + RIDGE * system[size - 1, size - 1] * np.eye(size), system[:size, size])
    given = _matrix(checks.column("given").combine_chunks())
    model.raw, model.calibrated = isotonic(model.ridge(given), checks.column("label").to_numpy().astype(float))
    return model


def _scores(batches: Iterator[pa.RecordBatch], model: QualityModel | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = model.score(_matrix(batch.column("given"))) if model and batch.num_rows else np.full(batch.num_rows, 0.5)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])


def score_quality(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) of every document.

    ``labels`` (``doc_id``, ``label`` 0 or 1) are what may be learnt from; at most
    ``most_labelled`` of them are used, chosen by a hash of the id.  Without labels
    of both kinds every score is one half."""
    given = keep(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_measure, "doc_id long, given array<double>"), "text-statistics")
    chosen = bounded_sample(labels.filter("label IN (0, 1)").dropDuplicates(["doc_id"]), "doc_id", most_labelled)
    model = fit_quality(keep(given.join(F.broadcast(chosen), "doc_id"), "labelled-statistics"))
    return given.mapInArrow(lambda batches: _scores(batches, model), "doc_id long, score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; labels of one fold in five are left out for testing."""
    labels = read_table(spark, folder, "labels").filter(crc_fold("doc_id", 5) != 0).select("doc_id", F.col("quality").alias("label"))
    return score_quality(read_table(spark, folder, "documents"), labels).select(
        "doc_id", (crc_fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
