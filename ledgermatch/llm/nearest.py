"""Exact search for the rows with the highest inner products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.vectors import Best, matrix, over_tiles, products, whole_numbers
from ledgermatch.session import stage

#: Queries and rows that are multiplied at once.
QUERY_BLOCK, ROW_BLOCK = 1024, 4096


def search_tile(queries: pa.Table, shard: pa.Table, width: int, k: int) -> pa.Table:
    """The ``k`` best rows of a shard for each query of a group."""
    ids, own = shard["id"].to_numpy(), queries["id"].to_numpy()
    rows, asked = matrix(shard["v"], width), matrix(queries["v"], width)
    best = Best(len(own), k)
    for q in range(0, len(own), QUERY_BLOCK):
        block = np.arange(q, min(q + QUERY_BLOCK, len(own)))
        for r in range(0, len(ids), ROW_BLOCK):
            part = ids[r : r + ROW_BLOCK]
            scores = products(asked[block], rows[r : r + ROW_BLOCK])
            scores[own[block][:, None] == part] = -np.inf
            needed = best.needed[block]
            if len(part) > k and np.isinf(needed).any():
                needed = np.maximum(needed, np.partition(scores, -k, axis=1)[:, -k])
            hit, row = np.nonzero((scores >= needed[:, None]) & (scores > -np.inf))
            best.add(block[hit], scores[hit, row], part[row])
    return pa.table({"query_id": pa.array(own), "finds": best.lists()})


def search(vectors: DataFrame, is_query: Column, k: int, scale: int = 256) -> DataFrame:
    """For each query the ``k`` other rows with the highest scores, all if fewer.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored.
    ``is_query`` picks the queries. A component counts as ``floor(scale * x)``, and
    the score is the inner product of these whole numbers. Equal scores go by
    the smaller id. Returns ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Rows without an id, and vectors that are null or hold a null or non-finite
    component, take no part. Components beyond 2^19 after scaling are cut to it.
    Shorter vectors count as if they ended in zeros. Rows that repeat an id are
    candidates of their own, but never for that id's query; as queries they are
    one, with the least vector. Queries without other rows give no result.
    """
    usable = vectors.select(
        F.col("vec_id").cast("long").alias("id"), whole_numbers("embedding", scale).alias("v"), is_query.alias("is_query")
    ).dropna(subset=["id", "v"])
    rows = stage(usable, "nearest", "vectors")
    queries = rows.where("is_query").groupBy("id").agg(F.min("v").alias("v"))
    find = lambda group, shard, width: search_tile(group, shard, width, k)
    found = over_tiles(queries, rows.select("id", "v"), find, ["query_id"], k)
    return found.select("query_id", F.posexplode("finds").alias("at", "found")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("found.id").alias("vec_id"), (-F.col("found.loss")).alias("score")
    )
