"""Finding benchmark passages in training documents by greedy string tiling.

A passage leaks when runs of at least ``min_tile`` equal words, matched
longest first and never overlapping, cover ``min_coverage`` of it; the runs
may come in any order, so reordered passages are found too.  Words are runs
of letters and digits, A-Z lower-cased.

Items with fewer words than ``min_tile`` cannot be told from ordinary text and
match nothing; null or empty texts hold nothing.  Repeated items are reported
once for each of their rows.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.tables import read_table
from playledger.llm.words import NOT_LETTERS, Words, find_words, shingle_names, slices

SEPARATORS = NOT_LETTERS & ~np.isin(np.arange(256), np.arange(48, 58))
MIN_TILE = 5
MIN_COVERAGE = 0.8
BLOCK_BYTES = 8 << 20

LEAKS = "doc_id long, item_id long, coverage double, tiles array<struct<item_start:int,doc_start:int,length:int>>"


def tile(seeds: np.ndarray, item_words: int, min_tile: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling from ``seeds``: rows (item position, document position)
    at which ``min_tile`` words agree.  Returns tiles (item start, document start, length)."""
    order = np.lexsort((seeds[:, 0], seeds[:, 1] - seeds[:, 0]))
    seeds = seeds[order]
    step = np.diff(seeds, axis=0)
    breaks = np.flatnonzero((step[:, 0] != 1) | (step[:, 1] != 1)) + 1
    first, last = np.r_[0, breaks], np.r_[breaks, len(seeds)] - 1
    heap = [(-int(seeds[b, 0] - seeds[a, 0] + min_tile), int(seeds[a, 1]), int(seeds[a, 0])) for a, b in zip(first, last)]
    heapq.heapify(heap)
    item_free, doc_marked, tiles = np.ones(item_words, bool), set(), []
    while heap and item_free.any():
        size, at_doc, at_item = heapq.heappop(heap)
        free = [bool(item_free[at_item + k]) and at_doc + k not in doc_marked for k in range(-size)]
        if all(free):
            item_free[at_item : at_item - size] = False
            doc_marked.update(range(at_doc, at_doc - size))
            tiles.append((at_item, at_doc, -size))
            continue
        begun = None  # part of it is taken: what is left waits for its turn by length
        for k, is_free in enumerate([*free, False]):
            if is_free and begun is None:
                begun = k
            elif not is_free and begun is not None:
                if k - begun >= min_tile:
                    heapq.heappush(heap, (begun - k, at_doc + begun, at_item + begun))
                begun = None
    return sorted(tiles)


class PassageIndex:
    """Every run of ``min_tile`` words of a block of benchmark items, sorted by fingerprint."""

    def __init__(self, items: pa.Table, min_tile: int):
        self.ids = items.column("item_id").to_pylist()
        words = find_words(items.column("text").combine_chunks(), SEPARATORS, fold=True)
        bounds = words.bounds()
        self.sizes = np.diff(bounds)
        names, row = whole_runs(words, min_tile)
        order = np.argsort(names, kind="stable")
        self.names, self.item, self.position = names[order], words.text[row][order], (row - bounds[words.text[row]])[order]

    def seeds(self, words: Words, min_tile: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Every agreement: text number, item number, item position, document position."""
        names, row = whole_runs(words, min_tile)
        low, high = np.searchsorted(self.names, names), np.searchsorted(self.names, names, side="right")
        found = np.flatnonzero(high > low)
        each = (high - low)[found]
        at = np.repeat(low[found] - np.r_[0, np.cumsum(each)[:-1]], each) + np.arange(each.sum()) if len(found) else np.zeros(0, int)
        row = np.repeat(row[found], each)
        text = words.text[row]
        return text, self.item[at], self.position[at], row - words.bounds()[text]


def whole_runs(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the runs of ``size`` words that lie in one text, and their first word."""
    names = shingle_names(words.names, size)
    row = np.flatnonzero(words.text[: len(names)] == words.text[len(words.text) - len(names) :])
    return names[row], row


def _leaks(batches: Iterator[pa.RecordBatch], index: PassageIndex, min_tile: int, min_coverage: float) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        text, item, at_item, at_doc = index.seeds(find_words(batch.column("text"), SEPARATORS, fold=True), min_tile)
        order = np.lexsort((item, text))
        text, item, seeds = text[order], item[order], np.stack([at_item[order], at_doc[order]], axis=1)
        starts = np.flatnonzero(np.r_[True, (np.diff(text) != 0) | (np.diff(item) != 0)]) if len(text) else []
        rows = []
        for a, b in zip(starts, np.r_[starts[1:], len(text)].astype(int) if len(text) else []):
            size = int(index.sizes[item[a]])
            touched = np.zeros(size + 1, int)
            at = np.unique(seeds[a:b, 0])
            np.add.at(touched, at, 1)
            np.add.at(touched, at + min_tile, -1)
            if (np.cumsum(touched)[:size] > 0).sum() < min_coverage * size:
                continue  # tiles lie within these words, so they cannot cover enough
            tiles = tile(seeds[a:b], size, min_tile)
            coverage = sum(x[2] for x in tiles) / size
            if coverage >= min_coverage:
                rows.append({"doc_id": batch.column("doc_id")[int(text[a])].as_py(), "item_id": index.ids[item[a]], "coverage": coverage,
                             "tiles": [dict(zip(("item_start", "doc_start", "length"), x)) for x in tiles]})
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)


_TILE = pa.struct([("item_start", pa.int32()), ("doc_start", pa.int32()), ("length", pa.int32())])
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.list_(_TILE))])


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, min_tile: int = MIN_TILE, min_coverage: float = MIN_COVERAGE, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """One row for each document and benchmark item it holds, with the tiles.

    The benchmark goes to the executors in blocks of about ``block_bytes`` of
    text; documents are read once for each block and never shuffled.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(total / block_bytes)
    found = None
    for k in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow()
        if not block.num_rows:
            continue
        index = docs.sparkSession.sparkContext.broadcast(PassageIndex(block, min_tile))
        part = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            lambda batches, index=index: _leaks(batches, index.value, min_tile, min_coverage), LEAKS)
        found = part if found is None else found.unionByName(part)
    return docs.sparkSession.createDataFrame([], LEAKS) if found is None else found


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold passages of the benchmark, with the items they hold."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
