"""Compressing vectors to short codes, with exact integer codebooks.

Vectors are turned into integers and cut into equal parts; each part has a
codebook of a few entries, and a code names the nearest entry of every part.

The parts of some thousand vectors at a time are sorted along a Hilbert curve and
cut into flat blocks of neighbours, each with its bounding box and its sums.  In
every round the distances from box to entries leave a short list per block: an
entry that is farther than another from every point of the box cannot win.  A
block with one entry left adds its sums without a look at its members; the others
compare their members with the short list, in 64-bit integers.  Only sums per
entry leave a task.

Vectors that are null or hold null or non-finite numbers are dropped.  Shorter
vectors count as ending in zeros, and so does a width that parts do not divide.
Components too large for exact 64-bit distances (about 23,000 at width 64) count
as the largest that is not.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.tables import keep, read_table
from playledger.llm.vectors import finite, matrix

GROUP_VECTORS = 16_384
BLOCK_VECTORS = 64

_GROUP = "points binary, places binary, low binary, high binary, sums binary, sizes binary"


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """The order of ``points`` along a Hilbert curve through their bounding box."""
    axes = points.T[:63].astype(np.int64)
    bits = max(1, 63 // len(axes)) if len(axes) else 1
    bits = min(bits, 16)
    low = axes.min(axis=1, keepdims=True)
    axes = (axes - low) * ((1 << bits) - 1) // np.maximum(axes.max(axis=1, keepdims=True) - low, 1)
    for bit in range(bits - 1, 0, -1):  # from coordinates to the curve's own turned and mirrored frames
        below = (1 << bit) - 1
        for i in range(len(axes)):
            up = (axes[i] >> bit & 1).astype(bool)
            swap = np.where(up, 0, (axes[0] ^ axes[i]) & below)
            axes[0] ^= np.where(up, below, swap)
            axes[i] ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turn = np.zeros(points.shape[0], np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    key = np.zeros(points.shape[0], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | ((axis ^ turn) >> bit & 1)
    return np.argsort(key, kind="stable")


def group_blocks(values: np.ndarray, parts: int) -> dict[str, bytes]:
    """Sort each part of ``values`` (one row per vector) and describe its blocks."""
    points, places, low, high, sums = [], [], [], [], []
    starts = np.arange(0, len(values), BLOCK_VECTORS)
    for part in np.split(values, parts, axis=1):
        order = hilbert_order(part)
        part = part[order]
        points.append(part)
        places.append(order)
        low.append(np.minimum.reduceat(part, starts))
        high.append(np.maximum.reduceat(part, starts))
        sums.append(np.add.reduceat(part, starts))
    sizes = np.diff(np.r_[starts, len(values)])
    return {"points": np.stack(points).astype(np.int32).tobytes(), "places": np.stack(places).astype(np.int32).tobytes(), "low": np.stack(low).tobytes(),
            "high": np.stack(high).tobytes(), "sums": np.stack(sums).tobytes(), "sizes": sizes.tobytes()}


def short_lists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Which entries may be nearest to some point of each box (boxes x entries)."""
    middle = low + high
    rival = entries[((middle[:, None] - 2 * entries) ** 2).sum(axis=2).argmin(axis=1)][:, None]
    # |p - rival|^2 - |p - entry|^2 grows along each axis one way, so it is greatest in a corner of the box.
    ahead = entries - rival
    corner = np.where(ahead > 0, high[:, None], low[:, None])
    return (rival**2).sum(axis=2) - (entries**2).sum(axis=1) + 2 * (corner * ahead).sum(axis=2) >= 0


def nearest_entries(points: np.ndarray, open_blocks: np.ndarray, lists: np.ndarray, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For the members of ``open_blocks``: their rows, nearest entries (the first of equals) and squared distances."""
    lengths = lists.sum(axis=1)
    for length in np.unique(lengths[open_blocks]):
        blocks = open_blocks[lengths[open_blocks] == length]
        listed = np.nonzero(lists[blocks])[1].reshape(len(blocks), length)
        rows = blocks[:, None] * BLOCK_VECTORS + np.arange(BLOCK_VECTORS)
        inside = rows < len(points)
        members = points[np.minimum(rows, len(points) - 1)]
        near = entries[listed]
        distance = (near**2).sum(axis=2)[:, None] - 2 * np.matmul(members, near.transpose(0, 2, 1))
        best = distance.argmin(axis=2)
        squared = np.take_along_axis(distance, best[..., None], axis=2)[..., 0] + (members**2).sum(axis=2)
        yield rows[inside], np.take_along_axis(listed, best, axis=1)[inside], squared[inside]


class _Group:
    """The blocks of one group of vectors, as read back."""

    def __init__(self, row: dict, parts: int, width: int):
        self.sizes = np.frombuffer(row["sizes"], np.int64)
        shape = (parts, -1, width)
        self.points = np.frombuffer(row["points"], np.int32).reshape(parts, int(self.sizes.sum()), width)
        self.places = np.frombuffer(row["places"], np.int32).reshape(parts, -1)
        self.low, self.high, self.sums = (np.frombuffer(row[name], np.int64).reshape(shape) for name in ("low", "high", "sums"))


def _groups(batches: Iterator[pa.RecordBatch], parts: int, width: int) -> Iterator[tuple[dict, _Group]]:
    for batch in batches:
        for at in range(batch.num_rows):
            row = {name: batch.column(name)[at].as_py() for name in _GROUP.replace(" binary", "").split(", ")}
            yield batch.slice(at, 1), _Group(row, parts, width)


def _entry_sums(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One round: the sum of the members of every entry, and their number in the last place."""
    parts, count, width = books.shape
    total = np.zeros((parts, count, width + 1), np.int64)
    for _, group in _groups(batches, parts, width):
        for part, entries in enumerate(books):
            lists = short_lists(group.low[part], group.high[part], entries)
            settled = lists.sum(axis=1) == 1
            np.add.at(total[part], lists[settled].argmax(axis=1), np.c_[group.sums[part], group.sizes][settled])
            points = group.points[part].astype(np.int64)
            for rows, entry, _ in nearest_entries(points, np.flatnonzero(~settled), lists, entries):
                np.add.at(total[part], entry, np.c_[points[rows], np.ones(len(rows), np.int64)])
    if total.any():
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "total"])


def _codes(batches: Iterator[pa.RecordBatch], books: np.ndarray) -> Iterator[pa.RecordBatch]:
    parts, _, width = books.shape
    for batch, group in _groups(batches, parts, width):
        codes = np.zeros((group.points.shape[1], parts), np.uint8)
        error = np.zeros(len(codes), np.int64)
        for part, entries in enumerate(books):
            lists = short_lists(group.low[part], group.high[part], entries)
            for rows, entry, squared in nearest_entries(group.points[part].astype(np.int64), np.arange(len(lists)), lists, entries):
                places = group.places[part][rows]
                codes[places, part] = entry
                error[places] += squared
        digits = codes.tobytes().hex()
        given = batch.column("rows").flatten()
        for at in range(0, len(codes), 4096):
            some = range(at, min(at + 4096, len(codes)))
            yield pa.RecordBatch.from_arrays(
                [given.slice(at, len(some)), pa.array([digits[2 * parts * i : 2 * parts * (i + 1)] for i in some], pa.string()), pa.array(error[at : at + len(some)])],
                names=["row", "code", "error"])


def vector_codes(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> tuple[DataFrame, np.ndarray]:
    """Learn codebooks for ``vectors`` (``vec_id``, ``embedding``) and encode every row.

    Returns the rows, without ``embedding``, as a struct ``row`` with ``code`` (two hex digits
    a part) and ``error`` (squared distances, summed over the parts); and the codebooks, by part,
    entry (up to 256) and position.  The books start from the vectors with the least ids (of equal
    ids, the lesser vector) and stay smaller than ``entries`` if there are fewer vectors.
    """
    spark = vectors.sparkSession
    rows = vectors.filter(finite("embedding")).select(
        F.struct(*[F.col(f"`{name}`") for name in vectors.columns if name != "embedding"]).alias("row"), F.col("embedding").cast("array<double>"))
    first = rows.orderBy("row.vec_id", "embedding").limit(entries).select("embedding").collect()
    width = -(-(rows.agg(F.max(F.size("embedding"))).first()[0] or 1) // parts)
    most = isqrt((1 << 59) // (width * parts))
    row_type = rows.schema["row"].dataType.simpleString()

    def whole(column: pa.Array) -> np.ndarray:
        return np.clip(np.floor(matrix(column, width * parts) * scale), -most, most).astype(np.int64)

    def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            waiting.append((batch.column("row"), whole(batch.column("embedding"))))
            held += batch.num_rows
            if held >= GROUP_VECTORS:
                yield pack(waiting)
                waiting, held = [], 0
        if held:
            yield pack(waiting)

    def pack(waiting: list) -> pa.RecordBatch:
        given = pa.concat_arrays([rows for rows, _ in waiting])
        blocks = group_blocks(np.concatenate([values for _, values in waiting]), parts)
        return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays([0, len(given)], given), *[pa.array([data], pa.binary()) for data in blocks.values()]], names=["rows", *blocks])

    groups = keep(rows.mapInArrow(grouped, f"rows array<{row_type}>, {_GROUP}"), "vector-blocks")
    books = whole(pa.array([r["embedding"] for r in first], pa.list_(pa.float64()))).reshape(len(first), parts, width).transpose(1, 0, 2)
    for _ in range(rounds if first else 0):
        sums = groups.drop("rows").mapInArrow(lambda batches: _entry_sums(batches, books), "place long, total long").groupBy("place").agg(F.sum("total"))
        total = np.zeros(parts * len(first) * (width + 1), np.int64)
        for place, value in sums.collect():  # one row for every number of the codebooks
            total[place] = value
        total = total.reshape(parts, len(first), width + 1)
        count = total[..., -1:]
        books = np.where(count > 0, total[..., :-1] // np.maximum(count, 1), books)
    coded = groups.mapInArrow(lambda batches: _codes(batches, books), f"row {row_type}, code string, error long") if first else spark.createDataFrame([], f"row {row_type}, code string, error long")
    return coded, books


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings with their errors, also summed by label, and a digest of the codebooks."""
    coded, books = vector_codes(read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = keep(coded.select("row.vec_id", "row.label", "code", "error"), "vector-codes")
    # Written first, so that Spark knows how small the sums are.
    sums = keep(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of"))).select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
