"""Whiten embeddings with covariances that are exact integers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tillroll.llm.storage import fresh_fields, fresh_name, stored

COMPONENTS = 8
# A component becomes floor(SCALE * c) + OFFSET; larger ones than LIMIT count as LIMIT.
SCALE, OFFSET, LIMIT = 1024, 100_000, 2.0**30
# Rows whose bits are packed together.
BLOCK_ROWS = 1 << 15


def grid(vectors: np.ndarray) -> np.ndarray:
    """Each component as a whole number."""
    return np.floor(np.clip(vectors, -LIMIT, LIMIT) * SCALE).astype(np.int64) + OFFSET


def cross_products(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Column sums of `x` and the sums of products of any two columns, exact.

    Each column, less its minimum, is cut into bit planes, and each plane is packed
    across the rows into 64-bit words.  The bits that two planes share, counted and
    weighted by the planes' places, add up to the sum of products.  Both results
    hold Python integers, so nothing overflows.
    """
    n, d = x.shape
    least = x.min(axis=0)
    shifted = (x - least).T
    bits = max(int(shifted.max()).bit_length(), 1)
    rows = np.zeros((d, -(-n // 64) * 64), np.int64)
    rows[:, :n] = shifted
    planes = np.stack([np.packbits((rows >> b & 1).astype(np.uint8), axis=1).view(np.uint64) for b in range(bits)])
    products = np.zeros((d, d), object)
    for b, plane in enumerate(planes):
        for c in range(b, bits):
            shared = np.stack([np.bitwise_count(column & planes[c]).sum(axis=1, dtype=np.int64) for column in plane]).astype(object) << (b + c)
            products += shared if b == c else shared + shared.T
    least, sums = least.astype(object), shifted.sum(axis=1).astype(object)
    products += np.outer(least, sums) + np.outer(sums, least) + n * np.outer(least, least)
    return sums + n * least, products


@dataclass
class Whitening:
    """Sums and principal components of `count` vectors; column i of `components` belongs to `variances[i]`."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def apply(self, x: np.ndarray) -> tuple[list[int], np.ndarray]:
        """Exact squared distance of count * x from the sums, and the whitened coordinates.

        A distance of more than 38 digits is None.
        """
        fits = int(np.abs(x).max(initial=0)) * self.count < 2**61
        apart = x.astype(np.int64 if fits else object) * self.count - self.sums.astype(np.int64 if fits else object)
        white = (apart / self.count).astype(np.float64) @ self.components / np.sqrt(self.variances)
        if int(np.abs(apart).max(initial=0)) ** 2 * len(self.sums) >= 2**63:
            apart = apart.astype(object)
        return [v if v < 10**38 else None for v in (apart * apart).sum(axis=1).tolist()], white


def from_sums(count: int, sums: np.ndarray, products: np.ndarray, components: int = COMPONENTS) -> Whitening:
    """Centre the sums of products as integers, then take the leading eigenvectors.

    Directions without variance are left out.
    """
    covariance = ((count * products - np.outer(sums, sums)) / count**2).astype(np.float64)
    values, vectors = np.linalg.eigh(covariance)
    trace = np.trace(covariance)
    order = [i for i in np.argsort(-values)[:components] if values[i] > trace * len(sums) * np.finfo(float).eps]
    return Whitening(count, sums, vectors[:, order], values[order], values[order] / trace if order else values[order])


def _vectors(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def fit(vectors: DataFrame, length: int, components: int = COMPONENTS) -> Whitening:
    """Fit on all rows of `vectors`, whose one column holds arrays of `length` doubles.

    Tasks send on one number per pair of dimensions, whatever their rows.
    """
    first, second = np.triu_indices(length)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total, products = 0, np.zeros(length, object), np.zeros((length, length), object)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                x = grid(_vectors(batch.column(0).slice(start, BLOCK_ROWS), length))
                more, pairs = cross_products(x)
                count, total, products = count + len(x), total + more, products + pairs
        if count:
            values = [count, *total, *products[first, second]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(values)), pa.int32()), pa.array(list(map(int, values)), pa.decimal128(38, 0))], names=["place", "value"]
            )

    # (length + 1) * (length + 2) / 2 rows, however many vectors there are.
    found = vectors.mapInArrow(sums, "place int, value decimal(38,0)").groupBy("place").agg(F.sum("value").alias("value")).orderBy("place")
    values = np.array([int(r.value) for r in found.collect()], object)
    products = np.zeros((length, length), object)
    products[first, second] = products[second, first] = values[length + 1 :]
    return from_sums(values[0], values[1 : length + 1], products, components)


RESULT = [
    T.StructField("n", T.LongType()),
    T.StructField("deviation", T.DecimalType(38, 0)),
    T.StructField("whitened", T.ArrayType(T.DoubleType())),
    T.StructField("explained", T.ArrayType(T.DoubleType())),
]


def whiten(df: DataFrame, embedding: str = "embedding", keep: list[str] | None = None, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of all vectors along their leading principal components.

    Vectors that are null, empty or hold null or non-finite components are
    dropped.  Vectors of different lengths share no space; each length is fitted
    and whitened by itself.

    One row per vector: the columns `keep`, n (vectors fitted on), deviation (sum
    over dimensions of (n * x - sums)^2, exact, for the whole numbers x made by
    `grid`; null beyond 38 digits), whitened (one coordinate per component, largest variance first),
    explained (each component's share of the variance) and identity_error (the
    largest difference of the coordinates' covariance from the identity).  There
    are fewer components where the vectors vary in fewer directions.  Where `keep`
    has one of these names, the new column gets an underscore after it.
    """
    keep = keep or []
    kept = df.select(*[F.col(f"`{c}`") for c in keep])
    name = fresh_name(kept, "_vector")
    vectors = df.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{embedding}`").cast("array<double>").alias(name))
    usable = F.forall(name, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    vectors = vectors.where((F.size(name) > 0) & usable)
    *made, error = fresh_fields(kept, [*RESULT, T.StructField("identity_error", T.DoubleType())])
    schema = T.StructType([*kept.schema.fields, *made])
    white_name = made[2].name
    names = to_arrow_schema(schema).names
    spark = df.sparkSession
    out = spark.createDataFrame([], schema).withColumn(error.name, F.lit(None).cast("double"))
    # One turn per vector length, of which a table holds as many as models made it.
    for (length,) in vectors.select(F.size(name)).distinct().collect():
        same = vectors.where(F.size(name) == length)
        model = fit(same.select(name), length, components)

        def apply(batches: Iterator[pa.RecordBatch], model: Whitening = model, length: int = length) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                apart, white = model.apply(grid(_vectors(batch.column(len(keep)), length)))
                made = [
                    pa.array([model.count] * len(white), pa.int64()), pa.array(apart, pa.decimal128(38, 0)),
                    pa.array(list(white), pa.list_(pa.float64())), pa.array([model.explained] * len(white), pa.list_(pa.float64())),
                ]
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *made], names=names)

        white = stored(same.mapInArrow(apply, schema), "whitened")
        out = out.unionByName(white.withColumn(error.name, F.lit(_identity_error(white, white_name, len(model.variances)))))
    return out


def _identity_error(white: DataFrame, name: str, components: int) -> float:
    """How far the covariance of the written coordinates is from the identity."""
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    if not pairs:
        return 0.0
    found = white.select(*[F.covar_pop(F.get(name, F.lit(i)), F.get(name, F.lit(j))) for i, j in pairs]).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))
