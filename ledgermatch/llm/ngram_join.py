"""Joining documents whose five-word shingles overlap (Jaccard similarity).

1. Every document gets MinHash values, grouped into bands of several values.
   There are just enough bands to find a pair at the threshold with the
   wanted probability, and as many values per band as a limit on all values allows,
   since longer bands bring fewer dissimilar documents together. Documents with the same set of shingles form one class
   and go on as one node, so exact copies cost nothing from here on.
2. Nodes that share a band hash form a bucket. Instead of all pairs, each member
   is compared with one pivot of its bucket, on full shingle sets. The pivot is
   the member that shares most buckets with others, so in a group of edited
   copies it tends to be the original. Similar members are linked to it.
3. Members that no links connect with their pivot ("strays") may be similar to
   each other, or to connected members. By the triangle inequality of the Jaccard
   distance these are only members whose distance to the pivot is within
   ``1 - threshold`` of a stray's. Their pairs come from an exact prefix join
   (Xiao et al., 2008): two similar sets share one of their rarest shingles, at
   places that leave enough shingles to share. So no similar pair of a bucket
   is lost, and dissimilar members of a large group hardly ever meet.
4. Connected components over the links give the classes of similar documents.
5. Where links are to be counted, all nodes of a class are compared with each
   other. Classes are cut into blocks, and each pair of blocks is one product of
   matrices that returns a count per node, so pairs are never written.

Up to step 4 the pairs compared grow with the number of documents in a group, not
with its square. No step gathers a bucket: pivots are maxima with partial aggregates, and members
meet their pivot in joins whose hot keys Spark splits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.llm.shingles import flat_lists, scramble, shingle_hashes, word_hashes
from ledgermatch.llm.text import fresh, same_row
from ledgermatch.operators.groups import connected_components
from ledgermatch.session import stage

#: The most MinHash values that a document gets.
VALUES = 100
_SIGNED = "doc_id long, key long, a long, b long, bands array<long>"
#: Shingles hashed by all seeds at once; bounds the memory that a very long text takes.
_AT_ONCE = 4096


def banding(threshold: float, recall: float, values: int = VALUES) -> tuple[int, int]:
    """How many bands, and how many values in each.

    Finds a pair at the threshold with probability ``recall``. Of the ways that take at
    most ``values`` values in all, it is the one with the longest bands, or with bands of one if none does.
    """
    def bands(rows: int) -> int:
        return math.ceil(math.log(1 - recall) / math.log1p(-(threshold**rows))) if threshold < 1 else 1

    rows = 1
    while (rows + 1) * bands(rows + 1) <= values:
        rows += 1
    return bands(rows), rows


def _minima(shingles: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """For each seed, the least hash of any shingle."""
    least = np.full(len(seeds), np.iinfo(np.uint64).max)
    for k in range(0, len(shingles), _AT_ONCE):
        hashed = (shingles[k : k + _AT_ONCE] ^ seeds[:, None]) * (seeds[:, None] | np.uint64(1))
        least = np.minimum(least, hashed.min(axis=1))
    return least


def _sign(batches: Iterator[pa.RecordBatch], bands: int, rows: int):
    """Class hashes (128 bits of the shingle set) and band hashes of each document."""
    seeds = scramble(np.arange(1, bands * rows + 1, dtype=np.uint64))
    for batch in batches:
        flat, starts = flat_lists(batch.column(2))
        sets = np.zeros((len(starts) - 1, 2), np.uint64)
        hashes = []
        for d in range(len(starts) - 1):
            shingles = np.unique(shingle_hashes(flat[starts[d] : starts[d + 1]]))
            if not len(shingles):
                hashes.append(None)
                continue
            sets[d] = shingles.sum(), scramble(shingles + seeds[0]).sum()
            mixed = np.arange(bands, dtype=np.uint64)
            for column in _minima(shingles, seeds).reshape(bands, rows).T:
                mixed = scramble(mixed + column)
            hashes.append(mixed.view(np.int64))
        columns = [batch.column(0), batch.column(1), *(pa.array(sets[:, k].copy().view(np.int64)) for k in (0, 1))]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array(hashes, pa.list_(pa.int64()))], names=["doc_id", "key", "a", "b", "bands"]
        )


def _grams(words: str) -> F.Column:
    """The distinct shingles of a text, as hashes; a text under five words is one shingle."""
    w = F.col(words)
    runs = F.transform(F.slice(w, 1, F.greatest(F.size(w) - 4, F.lit(1))), lambda x, i: F.xxhash64(
        x, *(F.get(w, i + k) for k in range(1, 5))
    ))
    return F.array_distinct(runs)


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Adds ``distance`` (1 - Jaccard similarity) to pairs of ``node`` and ``pivot``."""
    left = pairs.join(sets, "node")
    right = sets.select(F.col("node").alias("pivot"), F.col("grams").alias("others"))
    both = F.size(F.array_intersect("grams", "others"))
    return left.join(right, "pivot").select(
        "node", "pivot", (1 - both / (F.size("grams") + F.size("others") - both)).alias("distance")
    )


def _prefix_pairs(nodes: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs of a stray and another node that may be similar, among ``nodes`` (``node``, ``stray``)."""
    tokens = sets.join(nodes, "node").select("node", "stray", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    tokens = tokens.join(tokens.groupBy("gram").agg(F.count(F.lit(1)).alias("found")), "gram")
    rarest = F.sort_array(F.collect_list(F.struct("found", "gram")))
    length = (F.col("n") - F.ceil(F.col("n") * threshold - 1e-9) + 1).cast("int")
    heads = tokens.groupBy("node", "stray", "n").agg(rarest.alias("rarest")).select(
        "node", "stray", "n", F.posexplode(F.slice("rarest", F.lit(1), length)).alias("at", "head")
    )
    heads = stage(heads.select("node", "stray", "n", (F.col("n") - F.col("at")).alias("rest"), "head.gram"), "ngram_join", "heads")
    a, b = heads.where("stray").alias("a"), heads.alias("b")
    # Similar sets share this many shingles, all from their first common one on.
    shared = (F.col("a.n") + F.col("b.n")) * (threshold / (1 + threshold)) - 1e-9
    once = ~F.col("b.stray") | (F.col("a.node") < F.col("b.node"))
    fits = (F.col("a.rest") >= shared) & (F.col("b.rest") >= shared) & once & (F.col("a.node") != F.col("b.node"))
    met = a.join(b, (F.col("a.gram") == F.col("b.gram")) & fits)
    return met.select(F.col("a.node").alias("node"), F.col("b.node").alias("pivot")).distinct()


def _count_similar(table: pa.Table, threshold: float) -> pa.Table:
    """For each node of two blocks, how many nodes of the other block are similar (of its own, if both are the same)."""
    flat, starts = flat_lists(table["grams"].combine_chunks())
    block, low, high = (table[c].to_numpy() for c in ("block", "low", "high"))
    sizes = np.diff(starts)
    _, column, found = np.unique(flat, return_inverse=True, return_counts=True)
    # Grams of one text alone are in no intersection.
    common = found[column] > 1
    row, column = np.repeat(np.arange(len(sizes)), sizes)[common], (np.cumsum(found > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    left, right = np.flatnonzero(block == low), np.flatnonzero(block == high)
    both = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, _AT_ONCE):
        a, b = np.searchsorted(column, (first, first + _AT_ONCE))
        held = np.zeros((len(sizes), min(_AT_ONCE, int(column[-1]) + 1 - first)), np.float32)
        held[row[a:b], column[a:b] - first] = 1
        both += held[left] @ held[right].T
    similar = both >= (threshold - 1e-9) * (sizes[left][:, None] + sizes[right] - both.astype(np.float64))
    n = np.zeros(len(sizes), np.int64)
    if low[0] == high[0]:
        np.fill_diagonal(similar, False)
    else:
        n[right] = similar.sum(axis=0)
    n[left] = similar.sum(axis=1)
    return pa.table({"node": table["node"], "n": n})


def _count_links(components: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """``node`` and ``n_links``: how many other nodes of its component are similar to it."""
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    sized = stage(components.join(sizes, "component"), "ngram_join", "sized")
    # The more nodes, the more and the larger blocks.
    blocks = F.ceil(F.sqrt("size") / 4).cast("int")
    block = F.pmod(F.xxhash64("node"), blocks).cast("int")
    dealt = sized.where("size > 2").join(sets, "node").select(
        "component", "node", "grams", block.alias("block"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
    )
    pairs = dealt.select(
        "component", "node", "grams", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )
    counted = pairs.groupBy("component", "low", "high").applyInArrow(lambda table: _count_similar(table, threshold), "node long, n long")
    two = sized.where("size = 2").select("node", F.lit(1).cast("long").alias("n"))
    return counted.union(two).groupBy("node").agg(F.sum("n").alias("n_links"))


def _links(members: DataFrame, texts: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Pairs of ``node`` and ``pivot`` that connect all similar members of each bucket, and the members' shingles."""
    far = 1 - threshold + 1e-9
    sizes = stage(
        members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "ngram_join", "buckets"
    )
    shared = stage(members.join(sizes, "bucket"), "ngram_join", "shared")
    meets = stage(shared.groupBy("node").agg(F.sum("size").alias("meets")), "ngram_join", "nodes")
    central = F.max(F.struct(F.col("meets"), (-F.col("node")).alias("minus"))).alias("most")
    pivots = stage(
        shared.join(meets, "node").groupBy("bucket").agg(central).select("bucket", (-F.col("most.minus")).alias("pivot")),
        "ngram_join", "pivots",
    )
    found = texts.join(meets.select("node"), "node").groupBy("node").agg(F.first("text").alias("text"))
    sets = stage(
        found.select("node", word_hashes().alias("words")).select("node", _grams("words").alias("grams")), "ngram_join", "sets"
    )
    rows = stage(shared.join(pivots, "bucket").where("node != pivot").select("bucket", "node", "pivot"), "ngram_join", "rows")
    compared = stage(_compare(rows.select("node", "pivot").distinct(), sets), "ngram_join", "compared")
    judged = stage(rows.join(compared, ["node", "pivot"]), "ngram_join", "judged")

    # A member is settled once any links connect it with its bucket's pivot.
    direct = compared.where(F.col("distance") <= far).select(F.col("node").alias("src"), F.col("pivot").alias("dst"))
    of = stage(connected_components(direct), "ngram_join", "connected")
    judged = judged.join(of.withColumnRenamed("component", "own"), "node", "left").join(
        of.select(F.col("node").alias("pivot"), F.col("component").alias("of_pivot")), "pivot", "left"
    )
    apart = F.coalesce("own", "node") != F.coalesce("of_pivot", "pivot")
    judged = stage(judged.withColumn("stray", apart), "ngram_join", "settled")
    strays = stage(judged.where("stray").groupBy("bucket").agg(F.min("distance").alias("nearest")), "ngram_join", "strays")
    could_link = F.col("stray") | (F.col("distance") >= F.col("nearest") - far)
    left = judged.join(strays, "bucket").where(could_link).groupBy("node").agg(F.max("stray").alias("stray"))
    more = _compare(_prefix_pairs(stage(left, "ngram_join", "left"), sets, threshold), sets)
    links = compared.union(more).where(F.col("distance") <= far)
    return links.select(F.least("node", "pivot").alias("node"), F.greatest("node", "pivot").alias("pivot")).distinct(), sets


def similar_documents(documents: DataFrame, threshold: float = 0.8, recall: float = 0.999, count_links: bool = True) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``class_id``, ``n_links``, ``n_copies``.

    ``class_id`` is the least ``doc_id`` among all documents that pairs with a
    similarity of at least ``threshold`` connect. ``n_links`` counts the
    different texts of the class that are themselves similar to this one; without
    ``count_links`` it is left out. ``n_copies`` counts the other rows with the
    same shingles. Texts under five words are one shingle. Documents without
    words, null texts among them, are like no other. A row without an id goes by
    the hash of its text instead. Rows that share an id count as one document.
    """
    bands, rows_per_band = banding(threshold, recall)
    key = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))
    signed = stage(
        documents.select(F.col("doc_id").cast("long"), key.alias("key"), word_hashes().alias("words"))
        .mapInArrow(lambda batches: _sign(batches, bands, rows_per_band), _SIGNED),
        "ngram_join", "signed",
    )
    classes = stage(
        signed.where("bands IS NOT NULL").groupBy("a", "b")
        .agg(F.min("key").alias("node"), F.count(F.lit(1)).alias("n"), F.first("bands").alias("bands")),
        "ngram_join", "classes",
    )
    members = classes.select("node", F.explode("bands").alias("bucket")).distinct()
    links, sets = _links(members, documents.select(key.alias("node"), "text"), threshold)
    links = stage(links, "ngram_join", "links")
    components = connected_components(links.select(F.col("node").alias("src"), F.col("pivot").alias("dst")))
    by_class = classes.select("a", "b", "node", "n")
    if count_links:
        components = stage(components, "ngram_join", "components")
        by_class = by_class.join(_count_links(components, sets, threshold), "node", "left")
    by_class = stage(by_class.join(components, "node", "left"), "ngram_join", "by_class")
    has_words = F.col("bands").isNotNull()
    rows = signed.select("doc_id", "key", F.when(has_words, F.col("a")).alias("a"), F.when(has_words, F.col("b")).alias("b"))
    return rows.join(by_class, ["a", "b"], "left").select(
        "doc_id",
        F.coalesce("component", "node", "key").alias("class_id"),
        *([F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")] if count_links else []),
        (F.coalesce("n", F.lit(1)) - 1).cast("long").alias("n_copies"),
    )


def keep_one_of_each(documents: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """``documents`` with one document of each class of similar ones.

    Which one stays follows from a hash of id and text. Of rows equal in both,
    one stays. Other documents without words all stay.
    """
    row, copy = fresh(documents, "_row", "_copy")
    keyed = documents.withColumn(row, same_row()[0])
    classes = similar_documents(keyed.select(F.col(row).alias("doc_id"), "text"), threshold, recall, count_links=False)
    kept = stage(classes.where("doc_id = class_id").select(F.col("doc_id").alias(row)).distinct(), "ngram_join", "kept")
    numbered = F.row_number().over(Window.partitionBy(row).orderBy(row))
    return keyed.join(kept, row, "left_semi").withColumn(copy, numbered).where(F.col(copy) == 1).select(documents.columns)
