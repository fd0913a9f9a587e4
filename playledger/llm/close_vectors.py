"""Near-duplicate embeddings by tiles of quantised products.

All vectors are compared, in tiles of two blocks.  A block holds each vector
scaled to length 1 and rounded to 8-bit steps, and how far rounding moved it.
The product of two rounded vectors plus those distances bounds their cosine
from above; only pairs whose bound reaches the threshold are computed again
from the given numbers in double precision, so the result is exact.

A tile returns, for each vector, the number of its links and one vector of its
group: never the pairs, of which a group of copies has its size squared.

Vectors that are null, zero, or hold null or non-finite numbers have no links,
nor do vectors of different lengths.  Each row is a vector of its own, also
where ids repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.components import components
from playledger.llm.tables import keep, read_table

BLOCK_NUMBERS = 2**19
BLOCKS_A_PART = 2
STRIP_VECTORS = 512
CHECKED_PAIRS = 20_000


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose vector can have a cosine, with the vector as bytes."""
    for batch in batches:
        column = batch.column("embedding").cast(pa.list_(pa.float64()))
        size = pa.compute.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        values = column.flatten().to_numpy(zero_copy_only=False)
        edges = np.r_[0, np.cumsum(size)]
        bad = np.r_[0, np.cumsum(~np.isfinite(values))]
        live = np.r_[0, np.cumsum(np.nan_to_num(values) != 0)]
        fine = (np.diff(bad[edges]) == 0) & (np.diff(live[edges]) > 0)
        packed = [values[a:b].tobytes() if ok else b"" for a, b, ok in zip(edges, edges[1:], fine)]
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(size), pa.array(packed, pa.binary())], names=["node", "width", "vector"]).filter(pa.array(fine))


def _block(rows: pd.DataFrame) -> pd.DataFrame:
    given = np.frombuffer(b"".join(rows["vector"]), np.float64).reshape(len(rows), -1)
    largest = np.abs(given).max(axis=1, keepdims=True)
    unit = given / largest  # so that squares neither overflow nor vanish
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    step = np.abs(unit).max(axis=1, keepdims=True) / 127
    rounded = np.rint(unit / step).astype(np.int8)
    moved = np.linalg.norm(unit - rounded * step, axis=1)
    return pd.DataFrame({"width": [rows["width"].iloc[0]], "block": [rows["block"].iloc[0]], "nodes": [rows["node"].to_numpy(np.int64).tobytes()],
                         "rounded": [rounded.tobytes()], "step": [step.ravel().tobytes()], "moved": [moved.tobytes()], "unit": [unit.tobytes()]})


def join_groups(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of each pair; ``root`` names each member's least one."""
    while True:
        left, right = root[a], root[b]
        if (left == right).all():
            return root
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not (root == root[root]).all():
            root = root[root]


def _block_of(row, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A block's nodes, rounded vectors, how far rounding moved them, and unit vectors."""
    nodes, step = np.frombuffer(getattr(row, f"{side}_nodes"), np.int64), np.frombuffer(getattr(row, f"{side}_step"), np.float64)
    rounded = np.frombuffer(getattr(row, f"{side}_rounded"), np.int8).reshape(len(nodes), -1) * step[:, None].astype(np.float32)
    unit = np.frombuffer(getattr(row, f"{side}_unit"), np.float64).reshape(len(nodes), -1)
    return nodes, rounded, np.frombuffer(getattr(row, f"{side}_moved"), np.float64)[:, None], unit


def _tile(row, threshold: float) -> pd.DataFrame:
    same = row.left_block == row.right_block
    ids, rounded, moved, unit = _block_of(row, "left")
    other_ids, other_rounded, other_moved, other_unit = _block_of(row, "right")
    offset = 0 if same else len(ids)
    nodes = ids if same else np.r_[ids, other_ids]
    links, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    # 32-bit sums of products can be off by this much for wide vectors.
    slack = 1e-6 + rounded.shape[1] * 2.0**-22
    # |x.y - x'.y'| <= |x - x'| |y| + |x'| |y - y'|, with |x'| <= 1 + |x - x'|.  Two more
    # columns add this distance, so one product of matrices gives the bounds themselves.
    rows = np.hstack([rounded, moved, np.ones_like(moved)]).astype(np.float32)
    columns = np.hstack([other_rounded, np.ones_like(other_moved), (1 + moved.max()) * other_moved + slack]).astype(np.float32).T
    for at in range(0, len(ids), STRIP_VECTORS):
        i, j = np.divmod(np.flatnonzero(rows[at : at + STRIP_VECTORS] @ columns >= np.float32(threshold)), len(other_ids))
        i += at
        if same:
            i, j = i[i < j], j[i < j]
        for k in range(0, len(i), CHECKED_PAIRS):
            a, b = i[k : k + CHECKED_PAIRS], j[k : k + CHECKED_PAIRS]
            close = np.einsum("nd,nd->n", unit[a], other_unit[b]) >= threshold
            a, b = a[close], b[close] + offset
            links += np.bincount(a, minlength=len(nodes)) + np.bincount(b, minlength=len(nodes))
            root = join_groups(root, a, b)
    met = links > 0
    return pd.DataFrame({"node": nodes[met], "links": links[met], "group": nodes[root[met]]})


def _tiles(blocks: DataFrame, count: int) -> DataFrame:
    """Every two blocks of one width side by side, each also with itself.

    Tasks read the blocks they compare from where one shuffle has put them, so
    nothing is stored a tile, of which there are as many as blocks squared.
    """
    spread = blocks.repartition(-(-count // BLOCKS_A_PART))
    left, right = (spread.toDF(*[f"{side}_{name}" for name in blocks.columns]) for side in ("left", "right"))
    return left.join(right.hint("shuffle_replicate_nl"), F.expr("left_width = right_width AND left_block <= right_block"))


def close_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """For each row of ``vectors`` (``vec_id``, ``embedding``): ``n_links``, the number of
    others with a cosine of at least ``threshold``; ``component_id``, the least id it is
    linked to, directly or through others; ``kept``, whether that is its own."""
    rows = keep(vectors.select(F.col("vec_id").cast("long"), "embedding").withColumn("node", F.monotonically_increasing_id()), "vectors")
    usable = rows.select("node", "embedding").mapInArrow(_usable, "node long, width long, vector binary")
    numbers = rows.agg(F.sum(F.greatest(F.size("embedding"), F.lit(0)))).first()[0] or 0
    count = max(1, -(-numbers // BLOCK_NUMBERS))
    blocks = keep(
        usable.withColumn("block", F.pmod(F.xxhash64("node"), F.lit(count))).groupBy("width", "block")
        .applyInPandas(_block, "width long, block long, nodes binary, rounded binary, step binary, moved binary, unit binary"), "vector-blocks")

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield _tile(row, threshold)

    found = keep(_tiles(blocks, count).mapInPandas(links, "node long, links long, group long"), "vector-links")
    linked = found.groupBy("node").agg(F.sum("links").alias("n_links"))
    groups = components(found.select(F.col("node").alias("a"), F.col("group").alias("b")))
    placed = rows.select("vec_id", "node").join(linked, "node", "left").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    ids = placed.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return placed.join(ids, "component").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
        F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return close_vectors(read_table(spark, folder, "embeddings"))
