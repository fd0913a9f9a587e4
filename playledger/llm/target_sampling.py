"""Drawing the documents that read most like a target collection.

Runs of words are hashed to buckets.  A bucket's gain is the logarithm of how much
more often the target uses it than the documents do; a document's weight is its
mean gain.  Adding Gumbel noise and taking the highest scores draws without
replacement, in proportion to the weights' exponentials.

A batch's texts are joined with separators that no word can hold, and one pass of a
regular expression finds words and separators alike.  The separators' places give
each word's document, which rules out runs across documents before they are counted.
Texts longer than a piece are read in pieces cut between words, so memory does not grow
with them; a piece repeats the last words before it, for the runs that cross the cut.

Null and empty texts have no words and the weight 0.  Rows with equal ids and texts have
equal scores and follow each other in rank.  A null id counts as an empty one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.llm.tables import keep, read_table

PIECE_CHARS = 1 << 20
CACHED_WORDS = 1 << 18

#: Small ASCII letters and digits; every character of other scripts counts as a letter.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
_LOWER = bytes.maketrans(bytes([*range(65, 91), 0]), bytes([*range(97, 123), 32]))
_TOKEN = re.compile(rf"{WORD}+|\x00")
_GAP = re.compile(rf"(?!{WORD}|[A-Z]).", re.DOTALL)


class _Buckets(dict):
    """Buckets of words met before; forgotten when there are too many."""

    def __init__(self, count: int):
        self.count = count

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = bucket = crc32(word.encode()) % self.count if word != "\0" else -1
        return bucket


def pieces(texts: pa.Array) -> Iterator[list[tuple[int, str, bool]]]:
    """Batches of bounded size of (row, text, whether it goes on from the piece before)."""
    batch, held = [], 0
    for row, value in enumerate(texts):
        text = value.as_py() or ""
        at = 0
        while True:
            cut = _GAP.search(text, at + PIECE_CHARS) if len(text) > at + PIECE_CHARS else None
            upto = cut.start() if cut else len(text)
            batch.append((row, text[at:upto], at > 0))
            held += upto - at
            if held >= PIECE_CHARS:
                yield batch
                batch, held = [], 0
            at = upto
            if at >= len(text):
                break
    if batch:
        yield batch


def text_features(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each piece of ``texts``: the row and the bucket of every run of 1 to ``longest`` words, and the row of every word."""
    known, tail = _Buckets(buckets), []
    for batch in pieces(texts):
        joined = []
        repeated = np.zeros(len(batch), np.int64)
        for i, (_, text, follows) in enumerate(batch):
            text = text.encode().translate(_LOWER).decode()
            if longest > 1:
                if not follows:
                    tail = []
                repeated[i] = len(tail)
                joined.append(" ".join([*tail, text]))
                tail = (tail + _TOKEN.findall(text))[-(longest - 1):] if len(text) >= PIECE_CHARS else tail
            else:
                joined.append(text)
        tokens = _TOKEN.findall("\0".join(joined))
        codes = np.fromiter(map(known.__getitem__, tokens), np.int64, len(tokens))
        ends = np.flatnonzero(codes < 0)  # where each document's words end
        rows = np.array([row for row, _, _ in batch])
        piece = np.searchsorted(ends, np.arange(len(codes)))
        since = np.arange(len(codes)) - np.r_[-1, ends][piece] - 1  # a word's place in its piece
        new = (codes >= 0) & (since >= repeated[piece])
        found = [(rows[piece[new]], codes[new])]
        for size in range(2, longest + 1):
            last = np.flatnonzero(new & (since >= size - 1))
            runs = (" ".join(tokens[i - size + 1 : i + 1]) for i in last.tolist())
            found.append((rows[piece[last]], np.fromiter((crc32(run.encode()) % buckets for run in runs), np.int64, len(last))))
        yield np.concatenate([r for r, _ in found]), np.concatenate([c for _, c in found]), found[0][0]


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of words of all ``texts`` (``text``) fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, codes, _ in text_features(batch.column("text"), longest, buckets):
                total += np.bincount(codes, minlength=buckets)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], names=["bucket", "uses"])

    out = np.zeros(buckets, np.int64)
    for bucket, uses in texts.select("text").mapInArrow(count, "bucket long, uses long").groupBy("bucket").agg(F.sum("uses")).collect():
        out[bucket] = uses
    return out


def target_sample(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000, percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Score ``docs`` (``doc_id``, ``text``) by likeness to the texts of ``target`` and draw ``percent`` of them.

    Only documents of at least ``least_words`` words can be drawn.  Returns for every
    document ``doc_id``, ``n_features`` (its runs of up to ``longest`` words), ``weight`` and
    ``score`` (in thousandths) and ``rank``, null if it was not drawn.
    """
    here, there = bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets)
    size, target_size = int(here.sum()) + buckets, int(there.sum()) + buckets
    gains = np.array([int(np.floor(1000 * log((t + 1) * size / ((s + 1) * target_size)))) for s, t in zip(here.tolist(), there.tolist())])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features, words, total = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            for rows, codes, word_rows in text_features(batch.column("text"), longest, buckets):
                features += np.bincount(rows, minlength=batch.num_rows)
                words += np.bincount(word_rows, minlength=batch.num_rows)
                np.add.at(total, rows, gains[codes])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(features), pa.array(words), pa.array(total // np.maximum(features, 1))],
                                             names=["doc_id", "n_features", "n_words", "weight"])

    weighed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, "doc_id long, n_features long, n_words long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    scored = keep(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))), "weighed-documents")
    fit = F.col("n_words") >= least_words
    drawn = scored.filter(fit).count() * percent // 100
    # Rows are numbered slice by slice of the score's range, from where the slices before end.
    order = [F.desc("score"), F.asc("doc_id")]
    sliced = keep(scored.filter(fit).repartitionByRange(*order).withColumn("slice", F.spark_partition_id()), "ranked-documents")
    starts, before = [], 0
    for number, count in sorted(sliced.groupBy("slice").count().collect()):
        starts += [F.lit(number), F.lit(before)]
        before += count
    place = F.row_number().over(Window.partitionBy("slice").orderBy(*order)) + (F.create_map(*starts)[F.col("slice")] if starts else 0)
    ranked = sliced.withColumn("rank", place.cast("long")).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.filter(~fit).withColumn("rank", F.lit(None).cast("long"))
    return ranked.drop("slice").unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words are those of the benchmark."""
    return target_sample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
