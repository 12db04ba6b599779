"""Link near-duplicate vectors found through spherical caps around code words.

Directions come from a random product code: the dimensions are cut into blocks,
each block has a few random directions, and any choice of one for each block is
a filter.  A vector belongs to all filters whose direction it exceeds a
threshold with.  List decoding finds them without trying each one: choices are
extended block by block and dropped as soon as the best remaining blocks cannot
lift them over the threshold.  Near vectors share filters with high probability,
others rarely do; pairs that share one are verified by their cosine in double
precision.

The code grows with the number of vectors, so that filters stay small.  Filters
that hold many near copies are cut into parts, and pairs of parts are compared
in tasks of their own.

Vectors are compared within equal label and length only.  A null label, a null,
empty or zero vector and one with null or non-finite components link with
nothing.  Vectors that are scaled or exact copies link like any others.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.graph import connected_components
from shelfwise.llm.storage import stored

BLOCKS = 4
PART_VECTORS = 1_000


@dataclass(frozen=True)
class ProductCode:
    """Random directions for each block and the number of filters a vector should exceed on average."""

    block_words: int
    hits: int = 32
    seed: int = 11

    @functools.cache
    def directions(self, length: int) -> list[np.ndarray]:
        rng = np.random.default_rng([self.seed, length])
        blocks = [rng.standard_normal((self.block_words, len(part)))
                  for part in np.array_split(np.arange(length), min(BLOCKS, length))]
        return [b / np.linalg.norm(b, axis=1)[:, None] / np.sqrt(len(blocks)) for b in blocks]

    def filters(self, vector: np.ndarray) -> np.ndarray:
        """Numbers of all filters that a unit vector exceeds the threshold with."""
        directions = self.directions(len(vector))
        parts = np.split(vector, np.cumsum([d.shape[1] for d in directions])[:-1])
        gains = [d @ part for d, part in zip(directions, parts, strict=True)]
        share = min(0.5, self.hits / self.block_words ** len(directions))
        threshold = -NormalDist().inv_cdf(share) / np.sqrt(len(vector))
        left = np.cumsum([0.0, *(g.max() for g in reversed(gains))])[::-1]
        enough = min(self.hits // 2, self.block_words ** len(directions))
        numbers = np.zeros(0, np.int64)
        while len(numbers) < enough:  # vectors far from all directions reach for more of them
            sums, numbers = np.zeros(1), np.zeros(1, np.int64)
            for gain, best_after in zip(gains, left[1:], strict=True):
                sums = (sums[:, None] + gain).ravel()
                numbers = (numbers[:, None] * self.block_words + np.arange(self.block_words)).ravel()
                keep = sums + best_after >= threshold
                sums, numbers = sums[keep], numbers[keep]
            threshold -= 0.05 * (abs(threshold) + 0.1)
        return np.sort(numbers)


def unit(vector: list[float | None] | None) -> np.ndarray | None:
    """The vector at length 1 in double precision, or None if it has no direction."""
    if not vector or None in vector:
        return None
    values = np.asarray(vector, np.float64)
    largest = np.abs(values).max()
    if not np.isfinite(largest) or largest == 0:
        return None
    values = values / largest
    return values / np.linalg.norm(values)


def cap_filters(vector: Column | str, code: ProductCode) -> Column:
    """Filters of a vector as an array column; none if it has no direction."""

    @F.arrow_udf("array<long>")
    def decoded(vectors: pa.Array) -> pa.Array:
        units = map(unit, vectors.to_pylist())
        return pa.array([[] if u is None else code.filters(u).tolist() for u in units], pa.list_(pa.int64()))

    return decoded(vector)


def linked_in_filter(ids: np.ndarray, vectors: np.ndarray, shared: list[list[int]], own: int,
                     parts: np.ndarray | None, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Per vector of one filter: links not yet counted in a lower filter, and the smallest id it hangs together with.

    With ``parts``, only vectors of different parts are compared.
    """
    near = vectors @ vectors.T >= cosine
    np.fill_diagonal(near, False)
    if parts is not None:
        near &= parts[:, None] != parts[None, :]
    root = ids.copy()
    if not near.any():
        return np.zeros(len(ids), np.int64), root
    while True:
        lower = np.minimum(root, np.where(near, root[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == root).all():
            break
        root = lower
    rows = np.flatnonzero(near.any(axis=1))
    lower_filters = [[f for f in shared[i] if f < own] for i in rows]
    names = {f: i for i, f in enumerate(sorted({f for fs in lower_filters for f in fs}))}
    holds = np.zeros((len(rows), len(names) or 1), np.float32)
    for i, fs in enumerate(lower_filters):
        holds[i, [names[f] for f in fs]] = 1
    counts = np.zeros(len(ids), np.int64)
    counts[rows] = (near[np.ix_(rows, rows)] & (holds @ holds.T == 0)).sum(axis=1)
    return counts, root


def _compare(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found: list[tuple[int, int, int]] = []
        for own, inside, members in zip(batch["filter"].to_pylist(), batch["inside"].to_pylist(), batch["members"],
                                        strict=True):
            rows = members.values
            ids = rows.field("vec_id").to_numpy()
            vectors = np.array([unit(v) for v in rows.field("embedding").to_pylist()])
            counts, roots = linked_in_filter(ids, vectors, rows.field("filters").to_pylist(), own,
                                             None if inside else rows.field("part").to_numpy(), cosine)
            linked = np.flatnonzero((counts > 0) | (roots != ids))
            found += zip(ids[linked].tolist(), counts[linked].tolist(), roots[linked].tolist(), strict=True)
        columns = zip(*found, strict=True) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["vec_id", "links", "root"])


def near_duplicates(vectors: DataFrame, cosine: float = 0.93, code: ProductCode | None = None) -> DataFrame:
    """Per vector (vec_id, embedding, label): n_links, component_id and whether it is kept."""
    vectors = vectors.select("vec_id", "embedding", "label")
    code = code or ProductCode(max(4, round((4 * vectors.count()) ** (1 / BLOCKS))))
    decoded = stored(vectors.where("label is not null").withColumn("filters", cap_filters("embedding", code)).withColumn(
        "length", F.size("embedding")))
    key = ["label", "length", "filter"]
    hits = decoded.withColumn("filter", F.explode("filters"))
    sizes = hits.groupBy(*key).count().where("count > 1").withColumn(
        "parts", F.ceil(F.col("count") / PART_VECTORS).cast("int")).drop("count")
    own = F.pmod(F.xxhash64("vec_id"), "parts").cast("int")
    placed = hits.join(sizes, key).withColumn("part", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    groups = placed.groupBy(*key, F.least("part", "other").alias("one"), F.greatest("part", "other").alias("two")).agg(
        F.collect_list(F.struct("vec_id", "embedding", "filters", "part")).alias("members"))
    found = stored(groups.select("filter", (F.col("one") == F.col("two")).alias("inside"), "members").mapInArrow(
        lambda batches: _compare(batches, cosine), "vec_id long, links long, root long"))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    components = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    return (vectors.select("vec_id").join(links, "vec_id", "left")
            .join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
