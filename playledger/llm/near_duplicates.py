"""Near-duplicate documents by one-permutation minimum hashing.

Two documents are linked when their sets of word shingles have a Jaccard
similarity of at least ``threshold`` per cent.  Links are found in three steps:

* one hash function deals a set's shingles over slots and keeps each slot's
  minimum; empty slots borrow from others by a fixed random order, so equal
  slots stay as likely as the similarity says.  Groups of slots are buckets;
* in each bucket all members are compared with one centre, the member that
  shares most buckets: as many candidates as members;
* only buckets whose members are still in several components are searched
  further, in tiles of bounded size: pairs of different components whose slots
  agree often enough for the threshold (but for one pair in some thousands).

Every candidate is confirmed on the full sets.  Documents with equal sets are
one node throughout.  A text without words has an empty set and no links; one
with fewer words than a shingle is a single shingle.  Repeated ids count as
separate rows with the same id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.components import components
from playledger.llm.tables import keep, read_table
from playledger.llm.words import WHITE_SPACE, find_words, join_names, mix, shingle_names, slices

SLOTS = 240
MISSED = 1e-4  # most pairs at the threshold that may share no bucket
TILE_MEMBERS = 2048
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_SIGNED = np.int64


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle fingerprints of all texts, sorted within each text, and where each text begins."""
    words = find_words(texts, WHITE_SPACE, fold=True)
    names = shingle_names(words.names, size)
    whole = words.text[: len(names)] == words.text[len(words.text) - len(names) :]
    names, text = names[whole], words.text[: len(whole)][whole]
    bounds = words.bounds()
    short = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < size))
    for t in short:
        one = np.uint64(np.diff(bounds)[t]) + np.zeros(1, np.uint64)
        for name in words.names[bounds[t] : bounds[t + 1]]:
            one = join_names(one, name)
        names, text = np.append(names, one), np.append(text, t)
    order = np.lexsort((names, text))
    names, text = names[order], text[order]
    new = np.r_[True, (np.diff(text) != 0) | (names[1:] != names[:-1])] if len(names) else np.zeros(0, bool)
    return names[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _borrow_order() -> Iterator[np.ndarray]:
    random = np.random.default_rng(7)
    while True:
        yield random.integers(0, SLOTS, SLOTS)


def slot_minima(names: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of ``SLOTS`` minima for each set; sets without members stay empty."""
    sizes = np.diff(bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)
    slot = ((names >> np.uint64(32)) * np.uint64(SLOTS) >> np.uint64(32)).astype(np.int64)
    first = np.r_[True, (np.diff(text) != 0) | (np.diff(slot) != 0)] if len(names) else np.zeros(0, bool)
    out = np.full((len(sizes), SLOTS), _EMPTY)
    out[text[first], slot[first]] = names[first]
    filled = out != _EMPTY
    row, column = np.nonzero(~filled & (sizes > 0)[:, None])
    for lender in _borrow_order():
        if not len(row):
            return out
        source = lender[column]
        ready = filled[row, source]
        out[row[ready], column[ready]] = out[row[ready], source[ready]]
        row, column = row[~ready], column[~ready]


def band_rows(threshold: int) -> int:
    """Slots in a bucket's name: as many as let nearly all pairs at the threshold meet."""
    share = threshold / 100
    return max((rows for rows in range(1, SLOTS + 1) if SLOTS % rows == 0 and (1 - share**rows) ** (SLOTS // rows) <= MISSED), default=1)


def band_names(minima: np.ndarray, rows: int) -> np.ndarray:
    bands = minima.reshape(len(minima), SLOTS // rows, rows)
    names = np.broadcast_to(np.arange(SLOTS // rows, dtype=np.uint64), bands.shape[:2])
    for k in range(rows):
        names = join_names(names, bands[:, :, k])
    return names


def _set_keys(names: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.r_[np.uint64(0), np.cumsum(mix(names ^ np.uint64(0x5DEECE66D)), dtype=np.uint64)]
    return mix(sums[bounds[1:]] - sums[bounds[:-1]]).view(_SIGNED)


def _signatures(batches: Iterator[pa.RecordBatch], size: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        names, bounds = shingle_sets(batch.column("text"), size)
        sizes = np.diff(bounds)
        minima = slot_minima(names, bounds)
        bands = pa.FixedSizeListArray.from_arrays(pa.array(band_names(minima, rows).ravel().view(_SIGNED)), SLOTS // rows).cast(pa.list_(pa.int64()))
        short = mix(minima).astype(np.uint16)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes), pa.array(_set_keys(names, bounds), mask=sizes == 0), bands,
             pa.array([row.tobytes() for row in short], pa.binary())],
            names=["doc_id", "n_shingles", "set_key", "bands", "slots"])


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        names, bounds = shingle_sets(batch.column("text"), size)
        yield pa.RecordBatch.from_arrays(
            [pa.array(_set_keys(names, bounds)), pa.array([names[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
            names=["set_key", "members"])


def _similar(left: np.ndarray, right: np.ndarray, threshold: int) -> bool:
    """Whether two sorted sets share ``threshold`` per cent of all their members."""
    if 100 * min(len(left), len(right)) < threshold * max(len(left), len(right)):
        return False
    both = np.concatenate([left, right])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= threshold * (len(both) - shared)


def _confirm(batches: Iterator[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = [_similar(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64), threshold)
                  for a, b in zip(batch.column("left"), batch.column("right"))]
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _search_tile(rows: pd.DataFrame, least: float, threshold: int) -> pd.DataFrame:
    """Links that join different components: candidates are pairs whose slots agree in
    a share of at least ``least``, tried from the most alike on, and never within a
    component, so a tile returns fewer links than it has members."""
    slots = np.frombuffer(b"".join(rows["slots"]), np.uint16).reshape(len(rows), SLOTS)
    node, side = rows["node"].to_numpy(), rows["side"].to_numpy()
    root = np.unique(rows["component"], return_inverse=True)[1]
    one_side, tries = (side == side[0]).all(), []
    for i in range(len(rows) - 1):
        others = np.flatnonzero(root[i + 1 :] != root[i]) + i + 1
        if not one_side:
            others = others[side[others] != side[i]]
        if len(others):
            alike = (slots[others] == slots[i]).mean(axis=1)
            near = alike >= least
            tries.append(np.stack([alike[near], np.full(near.sum(), i), others[near]]))
    found = []
    if tries:
        tries = np.concatenate(tries, axis=1)
        sets = [np.frombuffer(x, np.uint64) for x in rows["members"]]
        for i, j in tries[1:, np.argsort(-tries[0], kind="stable")].T.astype(int).tolist():
            if root[i] != root[j] and _similar(sets[i], sets[j], threshold):
                found.append((node[i], node[j]))
                root[root == root[j]] = root[i]
    return pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)


def near_duplicates(docs: DataFrame, size: int = 5, threshold: int = 80) -> DataFrame:
    """One row for each document: ``n_shingles``, ``component_id`` (the least id it is
    linked to, directly or through others) and ``kept`` (whether that is its own)."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    rows = band_rows(threshold)
    signed = keep(docs.mapInArrow(lambda batches: _signatures(batches, size, rows),
                                  "doc_id long, n_shingles long, set_key long, bands array<long>, slots binary"), "signatures")
    nodes = (signed.filter("set_key IS NOT NULL").groupBy(F.col("set_key").alias("node"))
             .agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")))
    buckets = nodes.select("node", "doc_id", F.explode("bands").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("members")).filter("members > 1")
    shared = keep(buckets.join(sizes, "bucket"), "buckets")

    central = shared.groupBy("node").agg(F.sum("members").alias("rank"))
    ranked = shared.join(central, "node")
    centres = ranked.groupBy("bucket").agg(F.max(F.struct("rank", "node")).getField("node").alias("centre"))
    stars = (ranked.join(centres, "bucket").filter("node != centre")
             .select(F.least("node", "centre").alias("a"), F.greatest("node", "centre").alias("b")).distinct())

    wanted = shared.select("doc_id").distinct()
    members = keep(docs.join(wanted, "doc_id").select("text").mapInArrow(lambda batches: _sets(batches, size), "set_key long, members binary")
                   .dropDuplicates(["set_key"]), "shingle-sets")

    left, right = members.toDF("a", "left"), members.toDF("b", "right")
    links = keep(stars.join(left, "a").join(right, "b").select("a", "b", "left", "right")
                 .mapInArrow(lambda batches: _confirm(batches, threshold), "a long, b long"), "confirmed")
    first = components(links)
    placed = shared.join(first, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_buckets = (placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                    .filter("low != high").select("bucket"))
    share = threshold / 100
    least = share - 4 * math.sqrt(share * (1 - share) / SLOTS)
    slots = signed.filter("set_key IS NOT NULL").groupBy(F.col("set_key").alias("node")).agg(F.first("slots").alias("slots"))
    tiles = (
        placed.join(open_buckets, "bucket")
        .withColumn("chunks", F.ceil(F.col("members") / TILE_MEMBERS))
        .withColumn("side", F.pmod(F.xxhash64("node"), "chunks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
        .select("bucket", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"), "side", "node", "component")
        .join(slots, "node").join(members.toDF("node", "members"), "node")
    )
    rest = tiles.groupBy("bucket", "low", "high").applyInPandas(lambda rows: _search_tile(rows, least, threshold), "a long, b long")
    groups = components(links.union(rest))

    placed = signed.select("doc_id", "n_shingles", "set_key").join(groups.toDF("set_key", "group"), "set_key", "left")
    placed = placed.withColumn("group", F.coalesce("group", "set_key"))
    ids = placed.filter("group IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return (placed.join(ids, "group", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), size=3, threshold=85)
