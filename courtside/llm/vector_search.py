"""Exact search for the highest inner products through an index of distances to pivots.

Vectors get one more component that brings all to the same length; the highest inner product is
then the least distance. Each vector is keyed by its nearest pivot and its distance to that, and the
index is sorted by this key, so runs of neighbouring rows are rings around a pivot. A query is sent
only to the parts of the index that may hold a good enough vector by the triangle inequality. There it
visits the rings nearest to its own distance first, and stops once no further ring can hold a better one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.session import cut_lineage

SCALE = 1024
TOP = 10
NO_SCORE = np.iinfo(np.int64).min
PIVOTS = 64
SAMPLE_ROWS = 4096
BANDS = 4
RING_ROWS = 256
PART_ROWS = 65536
QUERY_BLOCK = 16384


def _as_matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact products of integer rows: in floating point where that is exact, else in integers."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 2 ** 53:
        return np.rint(a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Rows of the sample far from each other: each next pivot is the one farthest from those before."""
    chosen = [0]
    nearest = np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < min(count, len(sample)) and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def pivot_distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (rows ** 2).sum(1)[:, None] + (pivots ** 2).sum(1)[None, :] - 2 * rows @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def lengthened(vectors: np.ndarray, square: float) -> np.ndarray:
    """The vectors with one more component, so that all have the squared length `square`."""
    vectors = vectors.astype(np.float64)
    return np.hstack([vectors, np.sqrt(np.maximum(square - (vectors ** 2).sum(1), 0))[:, None]])


def band_borders(distances: np.ndarray) -> np.ndarray:
    """Per pivot, the distances that part the sample rows nearest to it into `BANDS` equal shares."""
    nearest, shares = distances.argmin(1), np.arange(1, BANDS) / BANDS
    own = [distances[nearest == p, p] for p in range(distances.shape[1])]
    return np.array([np.quantile(d, shares) if len(d) else np.zeros(BANDS - 1) for d in own]).reshape(-1, BANDS - 1)


def score_bound(ceiling: np.ndarray, own: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
    """The highest score possible in a ring from `near` to `far` around a pivot, for a query `own` away from that pivot.

    A vector is at least as far from the query as their distances to the pivot differ. A little is added for rounding.
    """
    return ceiling * (1 + 1e-7) + 1 - np.maximum(np.maximum(near - own, own - far), 0) ** 2 / 2


def search_rings(ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray, queries: dict, top: int) -> Iterator[tuple]:
    """(query number, vector ids, scores) of the best `top` of vectors sorted by their distance to one pivot.

    `queries` has the ids, the vectors, their distances to the pivot, the greatest score that
    distance 0 would mean, and for each the score that is known to be reached `top` times.
    """
    cuts = np.arange(0, len(ids), RING_ROWS)
    ends = np.append(cuts[1:], len(ids))
    near, far = distances[cuts], distances[ends - 1]
    ceiling = score_bound(queries["ceiling"][:, None], queries["distances"][:, None], near, far)
    order = np.argsort(-ceiling, axis=1)
    best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(ceiling)
    floor = queries["floor"].astype(np.float64)
    active = np.arange(len(ceiling))
    for step in range(len(cuts)):
        ring = order[active, step]
        active, ring = active[(go := ceiling[active, ring] >= floor[active])], ring[go]
        if not len(active):
            break
        for r in np.unique(ring):
            asking = active[ring == r]
            members = ids[cuts[r]:ends[r]]
            scores = inner_products(queries["vectors"][asking], vectors[cuts[r]:ends[r]])
            good = (scores >= floor[asking, None]) & (members != queries["ids"][asking, None])
            for at in np.flatnonzero(good.any(1)).tolist():
                n = asking[at]
                found, points = np.append(best[n][0], members[good[at]]), np.append(best[n][1], scores[at, good[at]])
                keep = np.lexsort((found, -points))[:top]
                best[n] = found[keep], points[keep]
                if len(keep) == top:
                    floor[n] = max(floor[n], points[keep[-1]])
    for n, (found, points) in enumerate(best):
        if len(found):
            yield n, found, points


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """Each component as floor(scale * x); null for a vector that is null or has a component without a finite value."""
    numbers = F.transform(vector.cast("array<double>"), lambda x: F.floor(x * scale).cast("long"))
    unusable = F.exists(vector.cast("array<double>"), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~F.coalesce(unusable, F.lit(True)), numbers)


def top_products(vectors: DataFrame, is_query: Column, top: int = TOP, scale: int = SCALE) -> DataFrame:
    """For every row that `is_query` selects, the `top` other rows with the highest inner product.

    Reads `vec_id` and `embedding`; returns query_id, rank (from 1), vec_id and score. Components are
    turned into whole numbers first, so scores are exact, and equal scores go to the smaller vec_id.
    Rows without an id or with an unusable vector take no part, repeated rows count once, and
    shorter vectors are filled up with zeros.

    Pivots and the borders of `BANDS` distance bands around each come from `SAMPLE_ROWS` rows; all rows
    are indexed. A band is cut into parts of about `PART_ROWS` rows and the queries into blocks of about
    `QUERY_BLOCK`; a task compares one part with those of one block that its band may serve.
    """
    usable = vectors.select("vec_id", is_query.alias("asks"), whole_numbers(vectors["embedding"], scale).alias("v")).where("vec_id is not null and v is not null")
    usable = usable.dropDuplicates(["vec_id", "v"])
    total = F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    size = usable.agg(F.max(F.size("v")).alias("width"), F.max(total).alias("square"), F.count_if("asks").alias("queries")).first()
    width, square, blocks = max(size["width"] or 0, 1), float(size["square"] or 0), size["queries"] // QUERY_BLOCK + 1
    usable = usable.withColumn("v", F.concat("v", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("v"))))
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vec_id", "v").toArrow()
    sample_ids, sample_vectors = sample["vec_id"].to_numpy(), _as_matrix(sample["v"], width)
    long_sample = lengthened(sample_vectors, square)
    pivots = choose_pivots(long_sample, PIVOTS) if len(sample_ids) else np.zeros((1, width + 1))
    borders = band_borders(pivot_distances(long_sample, pivots))

    @F.arrow_udf("struct<pivot: int, band: int, distance: double>")
    def key(v: pa.Array) -> pa.Array:
        found = pivot_distances(lengthened(_as_matrix(v, width), square), pivots)
        nearest = found.argmin(1)
        distance = found[np.arange(len(found)), nearest]
        band = (borders[nearest] < distance[:, None]).sum(1)
        return pa.StructArray.from_arrays([pa.array(nearest, pa.int32()), pa.array(band, pa.int32()), pa.array(distance)], ["pivot", "band", "distance"])

    keyed = cut_lineage(usable.select("vec_id", "asks", "v", key("v").alias("key")).select("vec_id", "asks", "v", "key.*"))
    parts = F.ceil(F.count(F.lit(1)) / PART_ROWS).cast("int")
    bands = cut_lineage(keyed.groupBy("pivot", "band").agg(parts.alias("parts"), F.min("distance").alias("near"), F.max("distance").alias("far")))
    known_bands = {name: column.to_numpy() for name, column in zip(bands.columns, bands.toArrow().columns)}

    @F.arrow_udf("struct<ceiling: double, floor: long, visits: array<struct<pivot: int, band: int, parts: int, own: double>>>")
    def plan(vec_id: pa.Array, v: pa.Array) -> pa.Array:
        ids, asked = vec_id.to_numpy(), _as_matrix(v, width)
        known = np.where(ids[:, None] == sample_ids[None, :], NO_SCORE, inner_products(asked, sample_vectors))
        floor = np.sort(known, axis=1)[:, -top] if known.shape[1] > top else np.full(len(ids), NO_SCORE)
        plain = np.hstack([asked.astype(np.float64), np.zeros((len(ids), 1))])
        ceiling = ((plain ** 2).sum(1) + square) / 2
        own = pivot_distances(plain, pivots)[:, known_bands["pivot"]]
        query, band = np.nonzero(score_bound(ceiling[:, None], own, known_bands["near"], known_bands["far"]) >= floor[:, None])
        visits = pa.StructArray.from_arrays([*(pa.array(known_bands[c][band], pa.int32()) for c in ("pivot", "band", "parts")), pa.array(own[query, band])],
                                            ["pivot", "band", "parts", "own"])
        starts = np.searchsorted(query, np.arange(len(ids) + 1)).astype(np.int32)
        return pa.StructArray.from_arrays([pa.array(ceiling), pa.array(floor), pa.ListArray.from_arrays(pa.array(starts), visits)], ["ceiling", "floor", "visits"])

    def search(queries: pa.Table, part: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(part):
            part, query_ids = part.sort_by("distance"), queries["vec_id"].to_numpy()
            asked = {"ids": query_ids, "vectors": _as_matrix(queries["v"], width), "distances": queries["own"].to_numpy(),
                     "ceiling": queries["ceiling"].to_numpy(), "floor": queries["floor"].to_numpy()}
            best = search_rings(part["member_id"].to_numpy(), _as_matrix(part["member"], width), part["distance"].to_numpy(), asked, top)
            found = [(np.full(len(ids), query_ids[n]), ids, scores) for n, ids, scores in best]
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    place = ["pivot", "band", "part", "block"]
    part_of = F.pmod(F.xxhash64("vec_id", "v"), "parts").cast("int")
    index = keyed.drop("asks").join(F.broadcast(bands), ["pivot", "band"]).select(
        F.col("vec_id").alias("member_id"), F.col("v").alias("member"), "distance", "pivot", "band", part_of.alias("part"))
    index = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = keyed.where("asks").select("vec_id", "v", F.pmod(F.xxhash64("v", "vec_id"), F.lit(blocks)).cast("int").alias("block"), plan("vec_id", "v").alias("plan"))
    asked = asked.select("vec_id", "v", "block", "plan.ceiling", "plan.floor", F.inline("plan.visits"))
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    found = asked.groupBy(*place).cogroup(index.groupBy(*place)).applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
