"""Languages of documents by multilingual mixture inference.

Every word is drawn from one of a document's languages.  How likely a language
is to write a word comes from its letter sequences (byte trigrams, smoothed);
expectation-maximisation then estimates each document's proportions.  Languages
are taken in order of their proportion as long as the likelihood gains more
than the penalty for one more.

Texts that are null or have no letter are ``und`` with score 0, as is every text
when there is nothing to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.tables import crc_fold, read_table
from playledger.llm.words import NOT_LETTERS, Words, find_words, slices

MOST_LEARNT = 50_000
TRIGRAMS = 1 << 15
STEPS = 12
PENALTY = 1.5  # times the logarithm of the number of words, for each language
UNKNOWN = "und"


def _trigrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Trigram buckets of all words, each with a mark before and after, and where each word's begin."""
    letters = np.where(NOT_LETTERS[words.data], 0, words.data).astype(np.uint32)
    padded = np.r_[np.uint32(0), letters, np.uint32(0)]
    codes = (padded[:-2] * np.uint32(0x01000193) ^ padded[1:-1]) * np.uint32(0x01000193) ^ padded[2:]
    return ((codes * np.uint32(0x9E3779B1)) >> np.uint32(17)).astype(np.int64), words.start


def _trigram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in slices(batches):
        words = find_words(batch.column("text"), NOT_LETTERS, fold=True)
        codes, _ = _trigrams(words)
        languages = np.array(batch.column("lang").to_pylist(), object)
        inside = ~NOT_LETTERS[words.data]
        of_text = np.repeat(np.arange(len(languages)), np.diff(words.offsets))
        for language in set(languages):
            own = (languages == language)[of_text] & inside
            totals[language] = totals.get(language, 0) + np.bincount(codes[own], minlength=TRIGRAMS)
    for language, counts in totals.items():
        met = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(met), pa.string()), pa.array(met), pa.array(counts[met])], names=["lang", "trigram", "uses"])


@dataclass
class LanguageModel:
    names: list[str]
    logs: np.ndarray  # language by trigram


def learn_languages(docs: DataFrame, most: int = MOST_LEARNT) -> LanguageModel:
    """Trigram likelihoods from ``text`` and ``lang``, from about ``most`` documents chosen by a hash of the id."""
    known = docs.filter("lang IS NOT NULL AND text IS NOT NULL")
    share = min(1.0, most / max(1, known.select("doc_id", "lang").count()))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    counts = chosen.select("text", "lang").mapInArrow(_trigram_counts, "lang string, trigram long, uses long").groupBy("lang", "trigram").agg(F.sum("uses").alias("uses")).toPandas()
    names = sorted(counts["lang"].unique())
    table = np.full((len(names), TRIGRAMS), 0.5)
    table[np.searchsorted(names, counts["lang"]) if names else [], counts["trigram"].to_numpy(np.int64)] += counts["uses"].to_numpy(float)
    return LanguageModel(names, np.log(table / table.sum(axis=1, keepdims=True)) if names else table)


def mixtures(likely: np.ndarray, text: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Proportions of languages in each text, and which of them are kept.

    ``likely``: language by word, relative to the word's likeliest language."""
    number = np.maximum(np.bincount(text, minlength=count), 1)
    shares = np.full((len(likely), count), 1 / len(likely))
    for _ in range(STEPS):
        weight = shares[:, text] * likely
        weight /= weight.sum(axis=0)
        shares = np.stack([np.bincount(text, row, minlength=count) for row in weight]) / number
    order = np.argsort(-shares, axis=0, kind="stable")
    rank = np.argsort(order, axis=0, kind="stable")
    best, chosen = np.full(count, -np.inf), np.zeros(count, int)
    for k in range(1, len(likely) + 1):
        some = np.where(rank < k, shares, 0)
        some = some / np.maximum(some.sum(axis=0), 1e-300)
        fit = np.bincount(text, np.log(np.maximum((some[:, text] * likely).sum(axis=0), 1e-300)), minlength=count)
        fit -= PENALTY * (k - 1) * np.log(number + 1)
        chosen, best = np.where(fit > best, k, chosen), np.maximum(fit, best)
    kept = rank < chosen
    shares = np.where(kept, shares, 0)
    return shares / np.maximum(shares.sum(axis=0), 1e-300), kept


def _predict(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        words = find_words(batch.column("text"), NOT_LETTERS, fold=True)
        codes, start = _trigrams(words)
        has_words = np.diff(words.bounds()) > 0
        for i in np.flatnonzero(has_words):  # bytes beyond ASCII may be signs, not letters
            a, b = words.offsets[i], words.offsets[i + 1]
            if not (~NOT_LETTERS[words.data[a:b]] & (words.data[a:b] < 128)).any():
                has_words[i] = any(map(str.isalpha, batch.column("text")[int(i)].as_py()))
        if model.names and len(words.names):
            sums = []
            for logs in model.logs:
                total = np.r_[0, np.cumsum(logs[codes])]
                sums.append(total[words.end] - total[start])
            sums = np.stack(sums)
            shares, kept = mixtures(np.exp(np.maximum(sums - sums.max(axis=0), -30)), words.text, batch.num_rows)
        else:
            shares, has_words = np.zeros((1, batch.num_rows)), np.zeros(batch.num_rows, bool)
            kept = shares > 0
        top = shares.argmax(axis=0)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array([model.names[t] if ok else UNKNOWN for t, ok in zip(top, has_words)], pa.string()),
            pa.array(np.where(has_words, np.minimum(shares.max(axis=0), 1), 0.0)),
            pa.array([[model.names[k] for k in np.flatnonzero(kept[:, i])] if ok else [] for i, ok in enumerate(has_words)], pa.list_(pa.string())),
        ], names=["doc_id", "lang_pred", "score", "languages"])


def identify_languages(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id``, the main language ``lang_pred``, its share ``score``, and all ``languages`` of every
    document, learnt from ``known`` (``doc_id``, ``text``, ``lang``)."""
    model = docs.sparkSession.sparkContext.broadcast(learn_languages(known))
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        lambda batches: _predict(batches, model.value), "doc_id long, lang_pred string, score double, languages array<string>")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; one fold in four is left out of learning, for testing."""
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs, docs.filter(crc_fold("doc_id", 4) != 2))
    return found.select("doc_id", (crc_fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "languages")
