"""Near-duplicate embeddings by an inverted multi-index."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.components import connected_components
from tillroll.llm.storage import numbered, stored

COSINE = 0.95
TARGET_RECALL = 0.99
# Vectors the codebooks are trained on, and those the number of cells to visit is set by.
TRAINING_VECTORS = 20_000
TUNING_VECTORS = 1_500
# Distinct vectors per grid cell to aim at, and vectors of one side in one comparison.
CELL_VECTORS = 48
GROUP_VECTORS = 2048


@dataclass
class MultiIndex:
    """Two codebooks, one for each half of the vectors; their product is the grid."""

    left: np.ndarray
    right: np.ndarray
    visits: int = 1

    def distances(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.left.shape[1]
        square = lambda a, c: ((a**2).sum(1)[:, None] - 2 * a @ c.T + (c**2).sum(1)).clip(0)
        return square(x[:, :half], self.left), square(x[:, half:], self.right)

    def nearest_cells(self, a: np.ndarray, b: np.ndarray) -> Iterator[int]:
        """All cells, nearest first, for the distances of one vector's halves.

        Multi-sequence traversal: with both lists of centres sorted by distance,
        a heap holds the front of cells whose nearer neighbours were visited.
        """
        k = len(b)
        i_of, j_of = np.argsort(a, kind="stable"), np.argsort(b, kind="stable")
        a, b, i_of, j_of = a[i_of].tolist(), b[j_of].tolist(), i_of.tolist(), j_of.tolist()
        front, seen = [(a[0] + b[0], 0, 0)], {(0, 0)}
        while front:
            _, i, j = heapq.heappop(front)
            yield i_of[i] * k + j_of[j]
            for cell in ((i + 1, j), (i, j + 1)):
                if cell[0] < len(a) and cell[1] < k and cell not in seen:
                    seen.add(cell)
                    heapq.heappush(front, (a[cell[0]] + b[cell[1]], *cell))

    def traverse(self, x: np.ndarray) -> np.ndarray:
        """The nearest `visits` cells of each vector, nearest first."""
        visits = min(self.visits, len(self.left) * len(self.right))
        return np.array([list(islice(self.nearest_cells(a, b), visits)) for a, b in zip(*self.distances(x))], np.int32).reshape(len(x), visits)

    def visits_between(self, x: np.ndarray, y: np.ndarray) -> list[int]:
        """How many cells the one of each pair that is sooner visits to reach the other's own cell."""
        own = lambda a, b: int(a.argmin()) * len(self.right) + int(b.argmin())
        found = []
        for of_x, of_y in zip(zip(*self.distances(x)), zip(*self.distances(y))):
            walks = zip(self.nearest_cells(*of_x), self.nearest_cells(*of_y))
            goals = own(*of_y), own(*of_x)
            found.append(next(n for n, cells in enumerate(walks, 1) if cells[0] == goals[0] or cells[1] == goals[1]))
        return found


def _codebook(x: np.ndarray, k: int, rng: np.random.Generator, turns: int = 12) -> np.ndarray:
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)].copy()
    for _ in range(turns):
        of = ((centres**2).sum(1) - 2 * x @ centres.T).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, of, x)
        counts = np.bincount(of, minlength=len(centres))
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def fit(sample: np.ndarray, vectors: int) -> MultiIndex:
    """Codebooks for `vectors` distinct vectors."""
    rng, x = np.random.default_rng(42), _unit(sample)
    half, k = x.shape[1] // 2, int(np.clip(np.sqrt(vectors / CELL_VECTORS), 1, 1024))
    return MultiIndex(_codebook(x[:, :half], k, rng), _codebook(x[:, half:], k, rng))


def visits_for(vectors: DataFrame, index: MultiIndex, cosine: float, recall: float) -> int:
    """How many cells to visit so that `recall` of all partners are found.

    For each of `vectors`, at most TUNING_VECTORS, a task makes up a partner exactly
    at the threshold and walks until one of the two reaches the other's cell.  Only
    the lengths of the walks return.  Partners that are closer are found more often.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _unit(np.array(batch.column(1).to_pylist(), np.float64))
                noise = np.array([np.random.default_rng(i).standard_normal(x.shape[1]) for i in batch.column(0).to_pylist()])
                noise -= (noise * x).sum(1, keepdims=True) * x
                y = cosine * x + np.sqrt(1 - cosine**2) * _unit(noise)
                yield pa.RecordBatch.from_arrays([pa.array(index.visits_between(x, y), pa.int64())], names=["visits"])

    needed = vectors.select("id", "embedding").mapInArrow(walk, "visits long").agg(F.percentile("visits", F.lit(recall))).first()[0]
    return int(np.ceil(needed))


def _place(vectors: DataFrame, index: MultiIndex, kind: str) -> DataFrame:
    """id, weight, vector as numbers of `kind`, own cell and visited cells of every vector."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _unit(np.array(batch.column(2).to_pylist(), np.float64))
                cells = index.traverse(x)
                given = pa.array([np.array(v, kind).tobytes() for v in batch.column(2).to_pylist()], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), given, pa.array(cells[:, 0]), pa.array(list(cells), pa.list_(pa.int32()))],
                    names=["id", "weight", "vector", "cell", "visits"],
                )

    return vectors.select("id", "weight", "embedding").mapInArrow(place, "id long, weight long, vector binary, cell int, visits array<int>")


def _spanning(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges from each node to the least of its component, which replace all of a-b."""
    nodes, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    i, j = at[: len(a)], at[len(a) :]
    least = np.arange(len(nodes))
    while True:
        new = least.copy()
        np.minimum.at(new, i, least[j])
        np.minimum.at(new, j, least[i])
        new = new[new]
        if (new == least).all():
            return nodes, nodes[least]
        least = new


def _links(placed: DataFrame, cosine: float, kind: str) -> DataFrame:
    """Per comparison and vector: the linked weight, and an edge that keeps them connected.

    A vector that visits a cell meets the cell's members.  Both sides of a cell
    are dealt into parts of about GROUP_VECTORS, and each pair of parts is one
    comparison, so a crowded cell is many small tasks.  Only sums and spanning
    edges leave a comparison, never all pairs.
    """
    probes = placed.select("*", F.explode("visits").alias("at"))
    parts = lambda n: F.ceil(n / F.lit(GROUP_VECTORS)).cast("int")
    # One row per cell, of which there are at most 1024 x 1024.
    sizes = probes.groupBy("at").agg(parts(F.count(F.lit(1))).alias("p"), parts(F.count(F.when(F.col("at") == F.col("cell"), 1))).alias("m")).where("m > 0")
    deal = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    columns = ["id", "weight", "vector", "cell", "visits", "at"]
    left = probes.join(F.broadcast(sizes), "at").select(*columns, deal(F.col("p")).alias("p"), every(F.col("m")).alias("m"))
    right = placed.withColumn("at", F.col("cell")).join(F.broadcast(sizes), "at").select(*columns, deal(F.col("m")).alias("m"), every(F.col("p")).alias("p"))
    both = left.withColumn("member", F.lit(False)).unionByName(right.withColumn("member", F.lit(True)))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        own = group["member"].to_numpy(bool)
        x = _unit(np.frombuffer(b"".join(group["vector"]), kind).reshape(len(group), -1).astype(np.float64))
        i, j = np.nonzero(x[~own] @ x[own].T >= cosine)
        a, b = np.flatnonzero(~own)[i], np.flatnonzero(own)[j]
        ids, cells, visits, weight = group["id"].to_numpy(), group["cell"].to_numpy(), group["visits"].to_numpy(), group["weight"].to_numpy()
        # If each visits the other's cell, the pair counts where the smaller id visits.
        once = np.array([ids[s] < ids[t] or (ids[s] != ids[t] and cells[s] not in visits[t]) for s, t in zip(a, b)], bool)
        a, b = a[once], b[once]
        if not len(a):
            return pd.DataFrame({"id": [], "links": [], "edge": []}).astype("int64")
        nodes, least = _spanning(ids[a], ids[b])
        links = np.zeros(len(nodes), np.int64)
        np.add.at(links, np.searchsorted(nodes, ids[a]), weight[b])
        np.add.at(links, np.searchsorted(nodes, ids[b]), weight[a])
        return pd.DataFrame({"id": nodes, "links": links, "edge": least})

    return both.groupBy("at", "p", "m").applyInPandas(compare, "id long, links long, edge long")


def _search(distinct: DataFrame, kind: str, cosine: float, recall: float) -> DataFrame:
    """Links between distinct vectors of one length."""
    chosen = distinct.orderBy(F.xxhash64("embedding"), "id")
    sample = chosen.limit(TRAINING_VECTORS).select("embedding").toArrow()
    index = fit(np.array(sample.column(0).to_pylist(), np.float64), distinct.count())
    # Vectors of one component have no partner exactly at the threshold.
    if index.left.shape[1]:
        index.visits = visits_for(chosen.limit(TUNING_VECTORS), index, cosine, recall)
    return stored(_links(stored(_place(distinct, index, kind), "embeddings"), cosine, kind), "embeddings")


def near_duplicates(
    vectors: DataFrame, embedding: str = "embedding", vec_id: str = "vec_id", cosine: float = COSINE, recall: float = TARGET_RECALL
) -> DataFrame:
    """Links between vectors whose cosine is at least `cosine`, and their groups.

    No pair below the threshold is linked; of those above, `recall` or more are
    found.  Equal vectors collapse before the search and are always linked.
    Vectors of different lengths have no cosine; each length gets an index of its
    own.  Vectors that are null, empty, zero, or hold null or non-finite components
    link with nothing.

    Returns vec_id, n_links (other rows linked directly), component_id (the
    smallest vec_id reachable) and kept (whether that is the row itself).
    """
    source = F.col(f"`{embedding}`")
    kind = "<f4" if vectors.select(source).schema[0].dataType.simpleString() == "array<float>" else "<f8"
    rows = numbered(
        vectors.select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), source.cast("array<double>").alias("embedding")), "row", "embeddings"
    )
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    good = F.coalesce(finite & F.exists("embedding", lambda v: v != 0), F.lit(False))
    distinct = stored(
        rows.where(good).groupBy("embedding").agg(F.min("row").alias("id"), F.count(F.lit(1)).alias("weight"), F.min("vec_id").alias("least")), "embeddings"
    )
    alone = rows.where(~good).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    # One turn per vector length, of which a table holds as many as models made it.
    lengths = [r.n for r in distinct.groupBy(F.size("embedding").alias("n")).count().orderBy("n").collect()]
    found = [_search(distinct.where(F.size("embedding") == n), kind, cosine, recall) for n in lengths]
    if found:
        links = reduce(DataFrame.union, found)
        groups = connected_components(links.select("id", "edge"))
        counted = (
            distinct.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
            .join(groups, F.col("id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "id"))
        )
        least = counted.groupBy("component").agg(F.min("least").alias("component_id"))
        members = stored(
            counted.join(least, "component").select("embedding", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id"), "embeddings"
        )
        alone = alone.union(rows.where(good).join(members, "embedding").select("vec_id", "n_links", "component_id"))
    return alone.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
