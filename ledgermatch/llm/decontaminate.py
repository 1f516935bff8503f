"""Finding passages of benchmark items in documents.

Windows as long as an item are fingerprinted by SimHash (64 bits, from the
window's words). How many bits may differ from an item's fingerprint follows from
the least similarity and the wanted recall at it. Fingerprints are filed by blocks
of their bits: two that differ in few bits differ in very few bits of at least one
block, so looking up each block's near values misses none. Pairs found are then
verified on their five-word shingles, weighted by how rare a shingle is among all items.

Only windows that begin or end where a run of the item's shingles does are
compared, also within a longer item. Any window can be moved to such a place
without losing a shingle that it shares with the item.

Documents are read once per block of items and never shuffled.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.shingles import SHINGLE_WORDS, flat_lists, scramble, shingle_hashes, word_hashes
from ledgermatch.llm.text import fresh, same_row
from ledgermatch.session import stage

#: Words of the items sent to the executors at once, about 100 MB with all they need. More take more passes.
WORDS_PER_PASS = 2_000_000
#: Words of windows that are fingerprinted at once.
WORDS_AT_ONCE = 1 << 17
#: Blocks of bits that fingerprints are filed by.
BLOCKS = 5
#: Share of the passages just at the least similarity whose fingerprints are near enough.
RECALL = 0.999
_FOUND = "doc_id long, item_id long, first_word long, n_words long, similarity double"


def fingerprints(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """SimHash of the windows of ``length`` words that begin at ``starts``."""
    ones = np.zeros((len(starts), 64), np.int64)
    step = max(1, WORDS_AT_ONCE // max(len(starts), 1))
    for at in range(0, length, step):
        part = words[starts[:, None] + np.arange(at, min(at + step, length))]
        ones += np.unpackbits(part.view(np.uint8).reshape(*part.shape, 8), axis=-1).sum(axis=1, dtype=np.int64)
    return np.packbits(2 * ones > length, axis=-1).view(np.uint64).ravel()


def radius_for(similarity: float, recall: float = RECALL) -> int:
    """How many of 64 bits may differ so that passages at ``similarity`` are found with probability ``recall``.

    Most words differ at a given similarity if they stand together at one end:
    then as large a share of the words as of the shingles. Each bit differs with
    the probability that belongs to the angle between the two sums of words.
    """
    differs = math.acos(2 * similarity / (1 + similarity)) / math.pi
    within = np.cumsum([math.comb(64, k) * differs**k * (1 - differs) ** (64 - k) for k in range(65)])
    return min(64, int(np.searchsorted(within, recall)))


class NearFingerprints:
    """Finds all of its fingerprints that differ in at most ``radius`` bits from given ones.

    Such a pair differs in at most ``radius // BLOCKS`` bits of at least one block.
    """

    def __init__(self, prints: np.ndarray, radius: int) -> None:
        self.prints, self.radius, self.blocks = prints, radius, []
        edges = [64 * k // BLOCKS for k in range(BLOCKS + 1)]
        for low, high in zip(edges, edges[1:]):
            values = self._block(prints, low, high)
            order = np.argsort(values, kind="stable")
            self.blocks.append((low, high, order, values[order]))

    @staticmethod
    def _block(prints: np.ndarray, low: int, high: int) -> np.ndarray:
        return (prints >> np.uint64(low)) & np.uint64((1 << (high - low)) - 1)

    def find(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of places: in ``asked`` and among the fingerprints."""
        pairs = []
        for low, high, order, filed in self.blocks:
            values = self._block(asked, low, high)[:, None] ^ near_values(high - low, self.radius // BLOCKS)
            first, end = np.searchsorted(filed, values), np.searchsorted(filed, values, side="right")
            counts = (end - first).ravel()
            within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            pairs.append(np.repeat(np.arange(values.size) // values.shape[1], counts) * len(filed)
                         + order[np.repeat(first.ravel(), counts) + within])
        query, item = np.divmod(np.unique(np.concatenate(pairs)), len(self.prints))
        near = np.bitwise_count(asked[query] ^ self.prints[item]) <= self.radius
        return query[near], item[near]


@functools.cache
def near_values(bits: int, radius: int) -> np.ndarray:
    """All values of ``bits`` bits with at most ``radius`` of them set."""
    values = np.arange(1 << bits, dtype=np.uint64)
    return values[np.bitwise_count(values) <= radius]


class Item(NamedTuple):
    """A benchmark item: its word hashes, its distinct shingles in order, and how many items hold each."""

    item_id: int | None
    words: np.ndarray
    shingles: np.ndarray
    holders: np.ndarray


class ItemIndex:
    """Some of ``n_items`` items, filed by length. What it finds for an item doesn't depend on the others in it."""

    def __init__(self, items: list[Item], n_items: int, least: float) -> None:
        self.items, self.least = items, least
        self.known, at = np.unique(np.concatenate([item.shingles for item in items]), return_inverse=True)
        #: For each known shingle a hash of the set of these items that hold it.
        self.held_by = np.zeros(len(self.known), np.uint64)
        marks = scramble(np.arange(1, len(items) + 1, dtype=np.uint64))
        np.add.at(self.held_by, at, np.repeat(marks, [len(item.shingles) for item in items]))
        self.weights = [np.log1p(n_items / item.holders) for item in items]
        self.totals = [float(weights.sum()) for weights in self.weights]
        #: What a shingle weighs that the item lacks.
        self.other_weight = math.log1p(n_items)
        lengths = np.array([len(item.words) for item in items])
        self.filed = {}
        for n in np.unique(lengths).tolist():
            own = np.flatnonzero(lengths == n)
            prints = np.concatenate([fingerprints(items[k].words, np.zeros(1, np.int64), n) for k in own])
            self.filed[n] = own, NearFingerprints(prints, radius_for(least))

    def is_known(self, shingles: np.ndarray) -> np.ndarray:
        return _is_in(shingles, self.known)

    def similarity(self, item: int, shingles: np.ndarray) -> float:
        """Weighted Jaccard similarity of an item and a window, given the window's shingles."""
        own = np.unique(shingles)
        at = np.minimum(np.searchsorted(self.items[item].shingles, own), len(self.weights[item]) - 1)
        both = self.items[item].shingles[at] == own
        return float(self.weights[item][at[both]].sum()) / (self.totals[item] + self.other_weight * int((~both).sum()))

    def search(self, words: np.ndarray, shingles: np.ndarray) -> dict[int, tuple]:
        """The best window of a document for each item that it holds: item -> (similarity, first, length)."""
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        holders = np.where(self.known[at] == shingles, self.held_by[at], np.uint64(0))
        best: dict[int, tuple] = {}
        if not holders.any():
            return best
        # Every run of one item's shingles begins and ends where the set of holders changes.
        size = min(SHINGLE_WORDS, len(words))
        edge = np.concatenate(([0], np.flatnonzero(holders[1:] != holders[:-1]) + 1, [len(holders)]))
        held = holders[edge[:-1]] != 0
        first, last = edge[:-1][held], edge[1:][held] - 1 + size
        for item_length, (own, prints) in self.filed.items():
            length = min(item_length, len(words))  # a document may hold most of an item and no more
            fit = lambda starts: np.unique(np.clip(starts, 0, len(words) - length))
            starts = fit(np.concatenate((first, last - length)))
            query, found = prints.find(fingerprints(words, starts, length))
            for n in np.unique(found).tolist():
                item = int(own[n])
                # Only where its own runs begin or end, so that other items don't change what is found.
                run = np.flatnonzero(np.diff(np.concatenate(([0], _is_in(shingles, self.items[item].shingles), [0]))))
                own_starts = fit(np.concatenate((run[::2], run[1::2] - 1 + size - length)))
                for start in np.intersect1d(starts[query[found == n]], own_starts).tolist():
                    alike = self.similarity(item, shingles[start : start + max(1, length - SHINGLE_WORDS + 1)])
                    if alike >= self.least and alike > best.get(item, (0,))[0]:
                        best[item] = (alike, start, length)
        return best


def _is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _search_batches(batches: Iterator[pa.RecordBatch], index: ItemIndex):
    for batch in batches:
        flat, starts = flat_lists(batch.column(1))
        doc_ids, rows = batch.column(0), []
        if len(flat) >= SHINGLE_WORDS:
            # One look over the whole batch; runs across two documents only cost a closer look.
            hits = np.flatnonzero(index.is_known(shingle_hashes(flat)))
            for d in np.unique(np.searchsorted(starts, hits, side="right") - 1).tolist():
                words = flat[starts[d] : starts[d + 1]]
                for n, (alike, first, length) in index.search(words, shingle_hashes(words)).items():
                    rows.append((doc_ids[d].as_py(), index.items[n].item_id, first, length, alike))
        names = ["doc_id", "item_id", "first_word", "n_words", "similarity"]
        types = [pa.int64()] * 4 + [pa.float64()]
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _item_shingles(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        flat, starts = flat_lists(batch.column(1))
        own = [np.unique(shingle_hashes(flat[a:b])).view(np.int64) for a, b in zip(starts, starts[1:])]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own, pa.list_(pa.int64()))], names=["number", "shingles"])


def weighed_items(benchmark: DataFrame) -> DataFrame:
    """Items of at least five words, each with its shingles and how many items hold them; a written table."""
    items = benchmark.select(F.col("item_id").cast("long"), word_hashes().alias("words")).where(F.size("words") >= SHINGLE_WORDS)
    items = stage(items.withColumn("number", F.monotonically_increasing_id()), "decontaminate", "items")
    shingles = items.select("number", "words").mapInArrow(_item_shingles, "number long, shingles array<long>")
    held = shingles.select("number", F.explode("shingles").alias("shingle"))
    counted = held.join(held.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")), "shingle")
    per_item = counted.groupBy("number").agg(F.collect_list(F.struct("shingle", "n")).alias("held"))
    whole = items.join(per_item, "number").select("number", "item_id", "words", F.col("held.shingle").alias("shingles"), F.col("held.n").alias("holders"))
    return stage(whole, "decontaminate", "weighed")


def _as_items(table: pa.Table) -> list[Item]:
    out = []
    for item_id, words, shingles, holders in zip(*(table[c] for c in ("item_id", "words", "shingles", "holders"))):
        values = lambda column: column.values.to_numpy()
        held = values(shingles).view(np.uint64)
        order = np.argsort(held)
        out.append(Item(item_id.as_py(), values(words).view(np.uint64), held[order], values(holders)[order]))
    return out


def find_passages(documents: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``item_id``, ``first_word``, ``n_words``, ``similarity``.

    One row per document row and item, with the window most similar to it, the
    first one of equals. Case, punctuation and spacing don't count. Items under five
    words, null and empty ones among them, are too short to tell and aren't
    searched for. Items that repeat are all reported. Null and empty documents hold
    nothing. Rows with a null ``doc_id`` are searched too.
    """
    spark = documents.sparkSession
    items = weighed_items(benchmark)
    n_items, n_words = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("words")), F.lit(0))).first()
    passes = -(-n_words // WORDS_PER_PASS)
    rows = documents.select(F.col("doc_id").cast("long"), word_hashes().alias("words"))
    found = spark.createDataFrame([], _FOUND)
    for k in range(passes):
        part = _as_items(items.where(F.pmod(F.xxhash64("number"), F.lit(passes)) == k).toArrow())
        if part:
            index = spark.sparkContext.broadcast(ItemIndex(part, n_items, min_similarity))
            hits = rows.mapInArrow(lambda b, index=index: _search_batches(b, index.value), _FOUND)
            found = hits if passes == 1 else found.union(hits)
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """``documents`` without those that hold a benchmark item. Ids may be null or repeat."""
    (row,) = fresh(documents, "_row")
    keyed = documents.withColumn(row, same_row()[0])
    found = find_passages(keyed.select(F.col(row).alias("doc_id"), "text"), benchmark, min_similarity)
    held = stage(found.select(F.col("doc_id").alias(row)).distinct(), "decontaminate", "held")
    return keyed.join(held, row, "left_anti").select(documents.columns)
