"""Comparing a set of query vectors with all rows, tile by tile.

Queries are dealt into groups and rows into shards, each of a bounded size. A tile
is one group with one shard. Spark brings both together in one task, which
compares them by matrix products and keeps a short list per query. The lists of
a query are then merged in a tree, so that no step holds more than a few of them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A tile holds about this much of the rows' vectors, and as much of the queries'.
TILE_BYTES = 32 << 20
#: Rows that a shard holds at least, so that small tables don't fall into dust.
SHARD_ROWS = 2048
#: Components beyond this are cut to it, which keeps every inner product exact in 64-bit floats.
LIMIT = 1 << 19
#: Lists of one query that are merged at once.
FAN_IN = 16

#: Finds of one query, best first. ``loss`` is the negated score, so that plain order serves.
FINDS = "array<struct<loss: long, id: long>>"


def whole_numbers(vector: str, scale: int = 256) -> Column:
    """``floor(scale * x)`` for every component; null where the vector or a component is null or not finite."""
    sound = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    cut = lambda x: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(x.cast("double") * scale)))
    return F.when(sound, F.transform(vector, lambda x: cut(x).cast("int")))


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One line per vector; shorter vectors end in zeros."""
    lists = vectors.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width))
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
    return out


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All inner products of the lines of ``a`` and ``b``, exact for whole numbers up to ``LIMIT``."""
    if a.size and b.size and a.shape[1] * np.abs(a).max() * np.abs(b).max() < 1 << 24:
        a, b = a.astype(np.float32), b.astype(np.float32)
    return a @ b.T


class Best:
    """The ``k`` best finds of each of ``n`` queries: highest scores, then smallest ids."""

    def __init__(self, n: int, k: int) -> None:
        self.n, self.k = n, k
        self.query = self.loss = self.id = np.zeros(0, np.int64)
        #: The score that a new find must reach, per query.
        self.needed = np.full(n, -np.inf)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(query):
            return
        query = np.concatenate((self.query, query))
        loss = np.concatenate((self.loss, -score.astype(np.int64)))
        ids = np.concatenate((self.id, ids))
        order = np.lexsort((ids, loss, query))
        query = query[order]
        first = np.arange(len(order)) - np.searchsorted(query, query) < self.k
        self.query, self.loss, self.id = query[first], loss[order[first]], ids[order[first]]
        counts = np.bincount(self.query, minlength=self.n)
        full = counts == self.k
        self.needed[full] = -self.loss[np.cumsum(counts)[full] - 1]

    def lists(self) -> pa.Array:
        ends = np.cumsum(np.bincount(self.query, minlength=self.n))
        finds = pa.StructArray.from_arrays([pa.array(self.loss), pa.array(self.id)], names=["loss", "id"])
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), finds)


def over_tiles(
    queries: DataFrame, rows: DataFrame, find: Callable[[pa.Table, pa.Table, int], pa.Table], keys: Sequence[str], k: int
) -> DataFrame:
    """The ``k`` best finds of all tiles for each value of ``keys``.

    ``rows`` is a written table and both tables hold whole-number vectors in
    ``v``. ``find`` gets a group of queries, a shard of rows and the length of
    the longest vector. It returns ``keys`` (long) and ``finds``.
    """
    size = rows.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.max(F.size("v")), F.lit(0)).alias("width")).first()
    at_once = max(1, TILE_BYTES // (8 * max(size.width, 1)))
    spread = min(rows.sparkSession.sparkContext.defaultParallelism, size.n // SHARD_ROWS)
    shards = max(1, -(-size.n // at_once), spread)
    groups = max(1, -(-queries.count() // at_once))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # A row's place in its file spreads rows evenly, whatever their ids and vectors.
    place = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    left = queries.withColumn("_group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")).withColumn("_shard", each(shards))
    right = rows.withColumn("_shard", F.pmod(place, F.lit(shards)).cast("int")).withColumn("_group", each(groups))
    tile, width = ["_group", "_shard"], size.width

    def run(key: tuple[pa.Scalar, ...], group: pa.Table, shard: pa.Table) -> pa.Table:
        found = find(group, shard, width)
        return found.append_column("_shard", pa.array(np.full(len(found), key[1].as_py()), pa.int32()))

    schema = ", ".join([*(f"{key} long" for key in keys), f"finds {FINDS}", "_shard int"])
    found = (
        left.repartition(groups * shards, *tile).groupBy(*tile)
        .cogroup(right.repartition(groups * shards, *tile).groupBy(*tile))
        .applyInArrow(run, schema)
    )
    # All lists of a query meet in one partition, so the levels of the tree need no further shuffle.
    merged = found.repartition(keys[0])
    while True:
        shards = -(-shards // FAN_IN)
        merged = merged.groupBy(*keys, F.floor(F.col("_shard") / FAN_IN).cast("int").alias("_shard")).agg(
            F.slice(F.array_sort(F.flatten(F.collect_list("finds"))), 1, k).alias("finds")
        )
        if shards == 1:
            return merged.drop("_shard")
