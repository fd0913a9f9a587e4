"""Removing passages that repeat across documents, by recompression.

A window of ``WINDOW`` consecutive words is removed when the same words also
start earlier: in a document with a smaller id, or further up in the same one.
All windows are judged on the texts as given, never on what is left.

Words are named by fingerprint and neighbours are paired in rounds, as
recompression does: a symbol of the left class followed by one of the right
class becomes one symbol.  A pair's name and class are hashes of what it
stands for, so every Spark task gives equal pairs the same name and no round
needs a shuffle.  The words of a run fall in one class and stay apart.  After
two rounds a symbol depends on at most three words to each side; equal windows
therefore hold equal symbols inside, and the window's least such symbol tells
where to look for its copies.  Only these anchors are shuffled, with the
fingerprints of the windows that chose them, which settle what repeats.

Null texts have no words.  Rows repeated whole count as one document; rows
that share an id but not a text are separate documents, in the order of a hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.tables import read_table
from playledger.llm.words import find_words, join_names, shingle_names, slices

WINDOW = 20
ROUNDS = 2
REACH = 3  # words to each side on which a symbol can depend after ROUNDS
CHOICES = WINDOW - 2 * REACH - 1  # places in a window where a symbol must begin to be whole and sure
CONTEXT = 2 * REACH + 2  # words around an anchor that all its windows share
_PLACE_BITS = np.uint64(28)
_PLACES = np.uint64((1 << 28) - 1)

ANCHORS = "anchor long, doc_id long, version int, start int, span int, windows binary"
SPANS = "doc_id long, version int, start int, span int"


def paired_symbols(names: np.ndarray, text: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """The symbols after ``rounds`` rounds of pairing, and the word at which each begins."""
    symbols, at = names, np.arange(len(names))
    for _ in range(rounds):
        right = (symbols >> np.uint64(17)) & np.uint64(1) == 1
        pair = np.flatnonzero(~right[:-1] & right[1:] & (text[at[:-1]] == text[at[1:]]))
        symbols = symbols.copy()
        symbols[pair] = join_names(symbols[pair], symbols[pair + 1])
        left = np.ones(len(symbols), bool)
        left[pair + 1] = False
        symbols, at = symbols[left], at[left]
    return symbols, at


def window_anchors(names: np.ndarray, text: np.ndarray) -> np.ndarray:
    """For each window, the word at which its least sure symbol begins."""
    symbols, at = paired_symbols(names, text)
    order = np.full(len(names), ~np.uint64(0))
    order[at] = symbols
    order = (order & ~_PLACES) | np.arange(len(names), dtype=np.uint64)
    low, width = order[REACH:], 1
    while 2 * width <= CHOICES:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    if width < CHOICES:
        low = np.minimum(low[: width - CHOICES], low[CHOICES - width :])
    return (low & _PLACES).astype(np.int64)


def _runs(flags: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of set flags with equal keys."""
    at = np.flatnonzero(flags)
    if not len(at):
        return at, at
    cut = np.diff(at) != 1
    for key in keys:
        cut |= key[at[1:]] != key[at[:-1]]
    return at[np.r_[True, cut]], at[np.r_[cut, True]]


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        batch = batch.take(pa.compute.sort_indices(batch, [("doc_id", "ascending"), ("version", "ascending")], null_placement="at_start"))
        words = find_words(batch.column("text"))
        if len(words.names) < WINDOW:
            continue
        doc, version = batch.column("doc_id"), batch.column("version").to_numpy()
        windows = shingle_names(words.names, WINDOW)
        text = words.text[: len(windows)]
        valid = text == words.text[WINDOW - 1 :]
        start = np.arange(len(windows)) - words.bounds()[text]
        anchor = window_anchors(words.names, words.text)[: len(windows)]

        # Copies within this slice are settled here, so a hot passage leaves one row for each slice.
        same = np.r_[False, [(doc[i] == doc[i - 1] and version[i] == version[i - 1]) for i in range(1, len(doc))]] if len(doc) else []
        row = np.arange(len(doc)) - np.maximum.accumulate(np.arange(len(doc)) * ~np.asarray(same, bool))
        identity = np.arange(len(doc)) - row
        _, first, which = np.unique(windows[valid], return_index=True, return_inverse=True)
        where = np.flatnonzero(valid)
        origin = where[first][which]
        repeats = np.zeros(len(windows), bool)
        repeats[where] = (identity[text[origin]] != identity[text[where]]) | (start[origin] != start[where])
        copies = np.zeros(len(windows), bool)
        copies[where] = origin != where

        head, tail = _runs(valid, text, anchor)
        done = np.minimum.reduceat(copies, head) if len(head) else np.zeros(0, bool)
        settled = np.zeros(len(windows), bool)
        for a, b in zip(head[done], tail[done]):
            settled[a : b + 1] = repeats[a : b + 1]
        context = shingle_names(words.names, CONTEXT).view(np.int64)
        packed = windows.astype(np.uint32)
        head, tail = head[~done], tail[~done]
        over, last = _runs(settled, text)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.r_[context[anchor[head] - REACH], windows[over].view(np.int64)]),
            doc.take(pa.array(text[np.r_[head, over]])), pa.array(version[text[np.r_[head, over]]]),
            pa.array(start[np.r_[head, over]].astype(np.int32)),
            pa.array(np.r_[np.zeros(len(head), np.int32), (last - over + WINDOW).astype(np.int32)]),
            pa.array([packed[a : b + 1].tobytes() for a, b in zip(head, tail)] + [b""] * len(over), pa.binary()),
        ], names=["anchor", "doc_id", "version", "start", "span", "windows"])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans whose windows came before; rows are sorted by anchor, document and start.

    Windows of the anchor at a batch's end are carried on, each once."""
    carried = None
    for batch in batches:
        anchor, span = batch.column("anchor").to_numpy(), batch.column("span").to_numpy()
        doc = batch.column("doc_id").to_numpy(zero_copy_only=False)
        doc = np.where(np.isnan(doc), -(2.0**62), doc).astype(np.int64) if doc.dtype.kind == "f" else doc
        version, begin = batch.column("version").to_numpy(), batch.column("start").to_numpy()
        payload = batch.column("windows")
        packed = np.frombuffer(b"".join(payload.to_pylist()), np.uint32)
        sizes = pa.compute.binary_length(payload).to_numpy() // 4
        row = np.repeat(np.arange(len(sizes)), sizes)
        start = begin[row] + np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        names = join_names(anchor[row].view(np.uint64), packed.astype(np.uint64))
        found = np.stack([names.view(np.int64), doc[row], version[row], start, anchor[row]])
        held = carried.shape[1] if carried is not None else 0
        every = np.concatenate([carried, found], axis=1) if held else found
        _, first, which = np.unique(every[0], return_index=True, return_inverse=True)
        if len(first):
            repeats = (every[1:4, first[which]] != every[1:4]).any(axis=0)[held:]
            carried = every[:, np.sort(first)]
            carried = carried[:, carried[4] == anchor[-1]]
        else:
            repeats = np.zeros(0, bool)
        head, tail = _runs(repeats, row)
        settled = np.flatnonzero(span)
        rows = np.r_[row[head], settled]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id").take(pa.array(rows)), pa.array(version[rows]),
            pa.array(np.r_[start[head], begin[settled]].astype(np.int32)),
            pa.array(np.r_[tail - head + WINDOW, span[settled]].astype(np.int32)),
        ], names=["doc_id", "version", "start", "span"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        texts, counts, removed = [], [], []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            words = (text or "").encode().split()
            counts.append(len(words))
            if spans:
                keep = np.ones(len(words), bool)
                for span in spans:
                    keep[span["start"] : span["start"] + span["span"]] = False
                words = [words[i] for i in np.flatnonzero(keep)]
            removed.append(counts[-1] - len(words))
            texts.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
            names=["doc_id", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Every document with ``n_words``, ``n_removed`` and ``text``: the words kept, joined by one space."""
    docs = docs.select(F.col("doc_id").cast("long"), F.hash("text").alias("version"), "text")
    spans = (
        docs.mapInArrow(_anchors, ANCHORS)
        .repartition("anchor").sortWithinPartitions("anchor", "doc_id", "version", "start")
        .mapInArrow(_repeats, SPANS)
        .groupBy(F.col("doc_id").alias("_doc"), F.col("version").alias("_version"))
        .agg(F.collect_set(F.struct("start", "span")).alias("spans"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("version") == F.col("_version"))
    return docs.join(spans, same, "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id long, n_words long, n_removed long, text string")


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a checksum of the rest."""
    kept = remove_repeated_passages(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
