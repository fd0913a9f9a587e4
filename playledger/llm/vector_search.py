"""Nearest vectors by learned partitions.

A bounded sample of the vectors is joined to its nearest neighbours, and that
graph is cut into parts of equal size with few neighbours apart.  A softmax
classifier then learns, from a vector alone, how the neighbours of such a
vector are spread over the parts.  Every row is indexed under its most probable
part.  A query is sent to its most probable parts, as many as it takes to reach
a certain probability in all, and compared there with every vector exactly.

That probability is set on sampled vectors that the classifier has not seen, so
that they find the wanted share of their neighbours.  Where the vectors form
clusters a few parts suffice; where they are spread evenly, as noise is, it
takes most of them.

Vectors that are null or zero, or hold null or non-finite numbers, take no part.
Shorter vectors count as ending in zeros.  Of equal vectors only the
``k + 1`` least ids can be among anyone's nearest, so that a vector with many
copies costs no more than another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.llm.tables import keep, read_table
from playledger.llm.vectors import finite, matrix

SAMPLE_VECTORS = 8192
MOST_PARTS = 128
RECALL = 0.95
NEIGHBOURS = 10
CHUNK_VECTORS = 4096
STRIP_QUERIES = 512

RESULT = "query_id long, rank int, vec_id long, score double"


@dataclass
class Router:
    """Softmax weights (last row: constant) for scaled vectors, and the probability to cover."""

    weights: np.ndarray
    scale: float
    cover: float

    def chances(self, vectors: np.ndarray) -> np.ndarray:
        logits = (vectors / self.scale) @ self.weights[:-1] + self.weights[-1]
        chances = np.exp(logits - logits.max(axis=1, keepdims=True))
        return chances / chances.sum(axis=1, keepdims=True)


def neighbour_graph(vectors: np.ndarray, others: np.ndarray, count: int, apart: bool) -> np.ndarray:
    """For each vector the rows of its ``count`` nearest ``others``; ``apart`` leaves out itself."""
    out = []
    for at in range(0, len(vectors), STRIP_QUERIES):
        near = vectors[at : at + STRIP_QUERIES] @ others.T
        if apart:
            near[np.arange(len(near)), np.arange(at, at + len(near))] = -np.inf
        out.append(np.argpartition(-near, count - 1, axis=1)[:, :count])
    return np.concatenate(out)


def _halve(size: int, a: np.ndarray, b: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Split a graph in two equal halves with few edges between them."""
    degree = np.bincount(a, minlength=size) + 1.0
    place = rng.normal(size=size)
    for _ in range(60):  # a node moves to the mean of its neighbours; the graph's slowest wave remains
        place = (place + np.bincount(a, place[b], minlength=size)) / degree
        place -= (place * degree).sum() / degree.sum()
        place /= np.abs(place).max() or 1.0
    side = np.zeros(size, bool)
    side[np.argsort(place, kind="stable")[size // 2 :]] = True
    cut = np.count_nonzero(side[a] != side[b])
    swaps = size // 8
    while swaps:  # exchange the nodes that have most neighbours on the other side
        gain = np.bincount(a, np.where(side[a] != side[b], 1, -1), minlength=size)
        order = np.argsort(-gain, kind="stable")
        moved = np.r_[order[side[order]][:swaps], order[~side[order]][:swaps]]
        tried = side.copy()
        tried[moved] = ~tried[moved]
        now = np.count_nonzero(tried[a] != tried[b])
        if now < cut:
            side, cut = tried, now
        else:
            swaps //= 2
    return side


def balanced_parts(near: np.ndarray, parts: int, seed: int = 0) -> np.ndarray:
    """Cut a neighbour graph into ``parts`` (a power of two) of equal size, by halving."""
    size, rng = len(near), np.random.default_rng(seed)
    a, b = np.repeat(np.arange(size), near.shape[1]), near.ravel()
    a, b = np.r_[a, b], np.r_[b, a]
    part = np.zeros(size, np.int64)
    made = 1
    while made < parts:
        inside = part[a] == part[b]
        a, b = a[inside], b[inside]
        for p in range(made):
            members = np.flatnonzero(part == p)
            local = np.empty(size, np.int64)
            local[members] = np.arange(len(members))
            own = part[a] == p
            part[members[_halve(len(members), local[a[own]], local[b[own]], rng)]] += made
        made *= 2
    return part


def fit_router(vectors: np.ndarray, parts: int, recall: float, steps: int = 150) -> Router:
    """Learn how the neighbours of a vector are spread over balanced parts of the sample."""
    scale = float(np.sqrt((vectors**2).sum(axis=1).mean() / vectors.shape[1])) or 1.0
    apart = max(1, len(vectors) // 8)  # held out, to set how much probability to cover
    unseen, seen = vectors[:apart], vectors[apart:]
    if parts == 1 or len(seen) <= 2 * parts:
        return Router(np.zeros((vectors.shape[1] + 1, 1)), scale, 1.0)
    count = min(NEIGHBOURS, len(seen) - 1)
    near = neighbour_graph(seen, seen, count, apart=True)
    part = balanced_parts(near, parts)
    target = np.zeros((len(seen), parts))
    np.add.at(target, (np.repeat(np.arange(len(seen)), count), part[near].ravel()), 1 / (count + 1))
    target[np.arange(len(seen)), part] += 1 / (count + 1)
    inputs = np.c_[seen / scale, np.ones(len(seen))]
    router = Router(np.zeros((inputs.shape[1], parts)), scale, 1.0)
    mean, square = np.zeros_like(router.weights), np.zeros_like(router.weights)
    for step in range(1, steps + 1):  # Adam over the whole sample
        slope = inputs.T @ (router.chances(seen) - target) / len(seen) + 1e-4 * router.weights
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        router.weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    home = router.chances(seen).argmax(axis=1)[neighbour_graph(unseen, seen, count, apart=False)]
    chances = router.chances(unseen)
    before = _chance_before(chances)
    # A neighbour is found if the parts more probable than its own don't cover enough yet.
    router.cover = float(np.quantile(np.take_along_axis(before, home, axis=1), recall)) + 1e-9
    return router


def _chance_before(chances: np.ndarray) -> np.ndarray:
    """For each part, the probability of all parts that are more probable."""
    order = np.argsort(-chances, axis=1, kind="stable")
    ranked = np.take_along_axis(chances, order, axis=1)
    before = np.empty_like(chances)
    np.put_along_axis(before, order, np.cumsum(ranked, axis=1) - ranked, axis=1)
    return before


def _route(batches: Iterator[pa.RecordBatch], router: Router, width: int) -> Iterator[pa.RecordBatch]:
    """Each vector with its part; each query also with every part to search."""
    for batch in batches:
        vectors = matrix(batch.column("embedding"), width)
        chances = router.chances(vectors)
        packed = pa.array([row.tobytes() for row in vectors], pa.binary())
        listed = np.flatnonzero(batch.column("listed").to_numpy(zero_copy_only=False))
        asked = np.flatnonzero(batch.column("asked").to_numpy(zero_copy_only=False))
        query, part = np.nonzero(_chance_before(chances[asked]) < router.cover)
        rows = np.r_[listed, asked[query]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[chances[listed].argmax(axis=1), part].astype(np.int32)), pa.array(np.arange(len(rows)) >= len(listed)),
             batch.column("vec_id").take(pa.array(rows)), packed.take(pa.array(rows))],
            names=["part", "is_query", "vec_id", "vector"])


def _nearest(rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest vectors of each query in one tile, nearest first."""
    found = []
    asked = rows["is_query"].to_numpy(bool)
    ids = rows["vec_id"].to_numpy(np.int64)
    packed = rows["vector"].to_numpy()
    if asked.any() and not asked.all():
        order = np.argsort(ids[~asked], kind="stable")
        others, other_ids = np.frombuffer(b"".join(packed[~asked][order])).reshape(len(order), -1), ids[~asked][order]
        for at in range(0, int(asked.sum()), STRIP_QUERIES):
            queries = np.frombuffer(b"".join(packed[asked][at : at + STRIP_QUERIES])).reshape(-1, others.shape[1])
            query_ids = ids[asked][at : at + STRIP_QUERIES]
            score = queries @ others.T
            score[query_ids[:, None] == other_ids] = -np.inf
            least = np.partition(score, max(0, score.shape[1] - k), axis=1)[:, max(0, score.shape[1] - k)]
            # Matrix products round differently by position: whatever may tie is computed again, in one fixed order.
            slack = 1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(others, axis=1).max()
            i, j = np.nonzero((score >= (least - slack)[:, None]) & (score > -np.inf))
            exact = np.concatenate([(queries[i[s : s + 65536]] * others[j[s : s + 65536]]).sum(axis=1) for s in range(0, len(i), 65536)] or [np.zeros(0)])
            order = np.lexsort((other_ids[j], -exact, i))
            i, j, exact = i[order], j[order], exact[order]
            best = np.arange(len(i)) - np.searchsorted(i, i) < k
            found.append(pd.DataFrame({"query_id": query_ids[i[best]], "vec_id": other_ids[j[best]], "score": exact[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_vectors(vectors: DataFrame, asked: Column, k: int = 20, recall: float = RECALL, sample: int = SAMPLE_VECTORS) -> DataFrame:
    """The ``k`` rows of ``vectors`` (``vec_id``, ``embedding``) with the largest inner product
    for every row where ``asked`` holds: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Rows with the query's own id are never its result; ties go to the smaller id.  At most
    ``sample`` vectors are learned from; ``recall`` is the share of neighbours to find at least.
    """
    spark = vectors.sparkSession
    rows = (vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.coalesce(asked, F.lit(False)).alias("asked"))
            .filter(finite("embedding") & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()))
    same = Window.partitionBy("embedding").orderBy("vec_id")
    listed = rows.withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= k + 1)
    listed = keep(listed.select("vec_id", "embedding", F.lit(False).alias("asked"), F.lit(True).alias("listed"), (F.col("copy") == 1).alias("first")), "vectors")
    count, width = listed.agg(F.count_if("first"), F.max(F.size("embedding"))).first()
    if not count:
        return spark.createDataFrame([], RESULT)
    # Hashes below a bound first, so that no task gets more than about twice the sample.
    sampled = listed.filter("first").withColumn("chance", F.pmod(F.xxhash64("vec_id"), F.lit(1 << 40)) / (1 << 40))
    sampled = sampled.filter(F.col("chance") < 2 * sample / count + 1e-6).orderBy("chance", "vec_id").limit(sample).select("embedding")
    parts = 1 << max(0, min(int(np.log2(MOST_PARTS)), int(np.log2(count)) // 2))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = [matrix(batch.column("embedding"), width) for batch in batches]
        if given:
            router = fit_router(np.concatenate(given), parts, recall)
            yield pa.RecordBatch.from_pylist([{"weights": router.weights.tobytes(), "scale": router.scale, "cover": router.cover}])

    learned = keep(sampled.coalesce(1).mapInArrow(fit, "weights binary, scale double, cover double"), "vector-router").first()
    router = Router(np.frombuffer(learned["weights"]).reshape(width + 1, -1), learned["scale"], learned["cover"])
    everything = listed.drop("first").unionByName(rows.filter("asked").withColumn("listed", F.lit(False)))
    routed = keep(everything.mapInArrow(lambda batches: _route(batches, router, width), "part int, is_query boolean, vec_id long, vector binary"), "routed-vectors")
    # Parts larger than a chunk are cut, and so are their queries; each pair of chunks meets once.
    sizes = {(r["part"], r["is_query"]): -(-r["count"] // CHUNK_VECTORS) for r in routed.groupBy("part", "is_query").count().collect()}
    chunks = {q: F.element_at(F.array(*[F.lit(sizes.get((p, q), 1)) for p in range(router.weights.shape[1])]), F.col("part") + 1) for q in (False, True)}
    own, other = (F.when(F.col("is_query"), chunks[q]).otherwise(chunks[not q]) for q in (True, False))
    tiles = routed.withColumn("own", F.pmod(F.xxhash64("vec_id"), own)).withColumn("other", F.explode(F.sequence(F.lit(0), other - 1)))
    tiles = tiles.withColumns({"left": F.when(F.col("is_query"), F.col("own")).otherwise(F.col("other")), "right": F.when(F.col("is_query"), F.col("other")).otherwise(F.col("own"))})
    found = tiles.select("part", "left", "right", "is_query", "vec_id", "vector").groupBy("part", "left", "right").applyInPandas(
        lambda tile: _nearest(tile, k), "query_id long, vec_id long, score double")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(nearest)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
