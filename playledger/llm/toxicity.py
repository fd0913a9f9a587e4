"""Toxicity by maximum-scoring segments.

Labelled documents give each word, and each beginning of a word (so that
inflected forms count together), a log-odds of standing in toxic rather than
other documents, with a Dirichlet prior in the corpus's proportions.  Near copies
teach as one text, or every name in a much copied insult would look toxic.  Words that
the labels clearly tie to toxic text score that; all others cost a little.  A
linear scan finds every segment of a text whose sum is as high as it can be,
so one insult in a long clean document counts as a passage of its own.

By extreme-value theory a harmless text of ``n`` words holds a segment of score
``S`` about ``K n exp(-S)`` times (scores are log-odds, so the scale is 1); ``K``
is measured on the documents labelled harmless.  How far a document's
significant segments exceed that expectation is calibrated to a probability.

Null, empty and wordless texts have no segment and get the score of a text
without toxic words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.tables import bounded_sample, crc_fold, keep, read_table
from playledger.llm.words import NOT_LETTERS, Words, find_words, shingle_names, slices

STEMS = (4, 6)  # bytes of a word's beginning that are tokens besides the word
MOST_LABELLED = 100_000
PRIOR_SHARE = 0.05  # the prior's weight against all counts
LEAST_Z = 3.0
OTHER_WORD = -0.05
SIGNIFICANT = 3.0  # twenty times likelier in toxic text


def word_tokens(words: Words) -> list[np.ndarray]:
    """Names of every word and of its beginnings; short words repeat their own name."""
    return [words.names, *(words.named(words.start, np.minimum(words.start + size, words.end)) for size in STEMS)]


def _kinds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's least shingle of three words, which near copies mostly share; shorter texts are of their own kind."""
    for batch in slices(batches):
        words = find_words(batch.column("text"), NOT_LETTERS, fold=True)
        names, bounds = shingle_names(words.names, 3), words.bounds()
        kinds = [int(names[a : b - 2].min().view(np.int64)) if b - a > 2 else doc for doc, a, b in zip(batch.column("doc_id").to_pylist(), bounds, bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kinds, pa.int64())], names=["doc_id", "kind"])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents of each label every word stands."""
    for batch in slices(batches):
        words = find_words(batch.column("text"), NOT_LETTERS, fold=True)
        label = batch.column("label").to_numpy().astype(np.int64)
        names, text = np.concatenate(word_tokens(words)), np.tile(words.text, 1 + len(STEMS))
        order = np.lexsort((text, names))
        names, text = names[order], text[order]
        if not len(names):
            continue
        new = np.r_[True, (names[1:] != names[:-1]) | (text[1:] != text[:-1])]
        names, positive = names[new], label[text[new]]
        head = np.flatnonzero(np.r_[True, names[1:] != names[:-1]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(names[head].view(np.int64)), pa.array(np.add.reduceat(positive, head)), pa.array(np.add.reduceat(1 - positive, head))],
            names=["word", "positive", "negative"])


def learn_words(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the words tied to label 1, sorted, and their log-odds.

    ``labelled`` has ``text`` and ``label``; the sums run in Spark and only clear
    cases (``LEAST_Z`` standard errors) come back."""
    counts = keep(labelled.mapInArrow(_word_counts, "word long, positive long, negative long")
                  .groupBy("word").agg(F.sum("positive").alias("positive"), F.sum("negative").alias("negative")), "word-counts")
    total = counts.agg(F.sum("positive").alias("positive"), F.sum("negative").alias("negative")).first()
    if not total.positive or not total.negative:
        return np.zeros(0, np.uint64), np.zeros(0)
    prior = PRIOR_SHARE * (F.col("positive") + F.col("negative"))
    weight = PRIOR_SHARE * (total.positive + total.negative)
    counts = counts.withColumns({"p": F.col("positive") + prior, "n": F.col("negative") + prior})
    odds = F.log(F.col("p") / (total.positive + weight - F.col("p"))) - F.log(F.col("n") / (total.negative + weight - F.col("n")))
    clear = counts.withColumn("odds", odds).filter(F.col("odds") / F.sqrt(1 / F.col("p") + 1 / F.col("n")) >= LEAST_Z).select("word", "odds").toArrow()
    words, odds = clear.column("word").to_numpy().view(np.uint64), clear.column("odds").to_numpy()
    order = np.argsort(words)
    return words[order], odds[order]


def best_segments(places: list[int], scores: list[float], other: float = OTHER_WORD) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first word, last word, score) in one pass.

    ``places`` and ``scores`` are the words with positive scores; every word
    between them scores ``other``, which is negative."""
    found: list[tuple[int, int, float, float]] = []  # first, last, sum before, sum up to its end
    total, at = 0.0, 0
    for place, score in zip(places, scores):
        total += other * (place - at)
        at = place + 1
        segment = (place, place, total, total + score)
        total += score
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= segment[2]:
                k -= 1
            if k < 0 or found[k][3] >= segment[3]:
                found.append(segment)
                break
            segment = (found[k][0], segment[1], found[k][2], segment[3])
            del found[k:]
    return [(first, last, end - start) for first, last, start, end in found]


def _passages(batches: Iterator[pa.RecordBatch], model: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    known, odds = model
    for batch in slices(batches):
        words = find_words(batch.column("text"), NOT_LETTERS, fold=True)
        bounds = words.bounds()
        value = np.zeros(len(words.names))
        for names in word_tokens(words) if len(known) else ():
            at = np.minimum(np.searchsorted(known, names), len(known) - 1)
            value = np.maximum(value, np.where(known[at] == names, odds[at], 0.0))
        hits = np.flatnonzero(value)
        passages = [[] for _ in range(batch.num_rows)]
        for text in np.unique(words.text[hits]).tolist():
            own = hits[np.searchsorted(hits, bounds[text]) : np.searchsorted(hits, bounds[text + 1])]
            for first, last, score in best_segments((own - bounds[text]).tolist(), value[own].tolist()):
                if score >= SIGNIFICANT:
                    passages[text].append({"start": first, "length": last - first + 1, "score": score})
        rest = [batch.column(name) for name in batch.schema.names if name != "text"]
        names = [name for name in batch.schema.names if name != "text"]
        kind = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("score", pa.float64())]))
        yield pa.RecordBatch.from_arrays([*rest, pa.array(np.diff(bounds)), pa.array(passages, kind)], names=[*names, "n_words", "passages"])


PASSAGES = "n_words long, passages array<struct<start:int,length:int,score:double>>"


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a probability in ``x``, by Newton's method with a small ridge."""
    beta, design = np.zeros(2), np.stack([x, np.ones(len(x))], axis=1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2), design.T @ (y - p) - 1e-3 * beta)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return float(max(beta[0], 0.0)), float(beta[1])


def toxic_passages(docs: DataFrame, labels: DataFrame, most_labelled: int = MOST_LABELLED) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: toxic likelier) and the toxic ``passages`` of every document.

    ``labels`` (``doc_id``, ``label`` 0 or 1) are what may be learnt from; at most
    ``most_labelled`` of them are used, chosen by a hash of the id."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    chosen = bounded_sample(labels.filter("label IN (0, 1)").dropDuplicates(["doc_id"]), "doc_id", most_labelled)
    labelled = docs.join(F.broadcast(chosen), "doc_id")
    different = keep(labelled.select("doc_id", "text").mapInArrow(_kinds, "doc_id long, kind long")
                     .groupBy("kind").agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct(), "different-texts")
    labelled = labelled.join(F.broadcast(different), "doc_id").select("text", F.col("label").cast("long"))
    model = docs.sparkSession.sparkContext.broadcast(learn_words(labelled))
    found = keep(docs.mapInArrow(lambda batches: _passages(batches, model.value), f"doc_id long, {PASSAGES}"), "toxic-passages")
    harmless = found.join(F.broadcast(chosen.filter("label = 0")), "doc_id").agg(F.sum(F.size("passages")), F.sum("n_words")).first()
    chance = min(1.0, ((harmless[0] or 0) + 0.5) * math.exp(SIGNIFICANT) / max(1, harmless[1] or 0))
    total = F.aggregate("passages", F.lit(0.0), lambda sum, x: sum + x["score"])
    found = found.withColumn("evidence", F.when(F.size("passages") > 0, F.greatest(F.lit(0.0), total - F.log("n_words") - math.log(chance))).otherwise(0.0))
    known = found.join(F.broadcast(chosen), "doc_id").groupBy("evidence", "label").agg(F.count("*").alias("n")).toPandas()
    if known["label"].nunique() < 2:
        slope, intercept = 1.0, -5.0
    else:
        slope, intercept = fit_logistic(np.repeat(known["evidence"], known["n"]).to_numpy(), np.repeat(known["label"], known["n"]).to_numpy(float))
    return found.select("doc_id", (1 / (1 + F.exp(-(slope * F.col("evidence") + intercept)))).alias("score"), "passages")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; labels of one fold in three are left out for testing."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").filter(crc_fold("doc_id", 3) != 1).select("doc_id", F.col("toxic").alias("label"))
    return toxic_passages(docs, labels).select(
        "doc_id", (crc_fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages")
