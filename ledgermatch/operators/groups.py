"""Connected components of an undirected graph held as an edge DataFrame.

Large-star and small-star rounds (Kiveris et al., 2014) rewire edges until every
node hangs directly on the least node of its component. A large-star links a
node's larger neighbours to the least node in its neighbourhood, a small-star
does the same with its smaller neighbours. The number of rounds grows with the
logarithm of a component's depth, and rounds run until the edges stay as they
are: chains of any length end. The number of edges never grows.

Work per half round is one aggregate with map-side combining and one join. The
aggregate's result is written out first, so that a node with very many
neighbours is a skewed join that Spark splits, not one large task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.session import discard, staged


def _linked_to_least(neighbours: DataFrame, kept: F.Column) -> tuple[DataFrame, str]:
    """Edges from the ``kept`` neighbours of each ``u`` to the least of ``u`` and all its neighbours."""
    least, path = staged(neighbours.groupBy("u").agg(F.least("u", F.min("v")).alias("m")), "components", "least")
    return neighbours.join(least, "u").where(kept & (F.col("v") != F.col("m"))).select(F.col("v").alias("u"), F.col("m").alias("v")), path


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` has comparable, non-null ``src`` and ``dst``. Returns ``node`` and
    ``component`` (the least node of its component) for every node on an edge."""
    spark = edges.sparkSession
    # Edges point from the larger node to the smaller one.
    down = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct()
    current, current_path = staged(down, "components", "edges")
    nodes = current.select(F.col("u").alias("node")).union(current.select("v")).distinct()
    nodes, _ = staged(nodes, "components", "nodes")
    current, before = current.where("u != v"), None
    while (state := _state(current)) != before:
        before = state
        both = current.union(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large, least_path = _linked_to_least(both, F.col("v") > F.col("u"))
        large, large_path = staged(large.distinct(), "components", "large")
        discard(spark, least_path)
        # A node whose larger neighbours moved away keeps its own link to the least.
        small, least_path = _linked_to_least(large, F.lit(True))
        links = small.union(spark.read.parquet(least_path).select("u", F.col("m").alias("v")))
        new, new_path = staged(links.where("u != v").distinct(), "components", "small")
        for old in (least_path, large_path, current_path):
            discard(spark, old)
        current, current_path = new, new_path
    return nodes.join(current.withColumnRenamed("u", "node"), "node", "left").select(
        "node", F.coalesce("v", "node").alias("component")
    )
