"""Scoring texts with a context tree over bytes.

Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) predicts each bit
of a byte from the bytes before it. Every context of up to ``DEPTH`` bytes keeps
Krichevsky-Trofimov counts for the 255 binary decisions that make up a byte.
How far a context is to be trusted against its longer ones follows from how well
either describes the training text. The mixture of all depths gives a
probability for each bit, and so a code length for each byte.

The tree grows with the corpus and is never in one place. It is cut into branches,
each with all contexts that end in the same ``STEM`` bytes. Spark weighs the
branches apart; only the nodes that join them, at most 65,536 whatever the
corpus, come together. Then each branch gives the probability of every byte that
follows its contexts anywhere in the documents. The few frequent ones are looked
up where a text is read, the others are joined.

Texts are read with A-Z lower-cased. Each is a sequence of bytes and one end
sign, so the probabilities of all possible texts sum to one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.byte_grams import gram_chunks
from ledgermatch.llm.text import ascii_lower, text_or_empty, words
from ledgermatch.session import stage

DEPTH = 4
#: Bytes that the contexts of one branch have in common.
STEM = 2
#: Grams that a task weighs at once, on average.
GRAMS_PER_TASK = 250_000
#: Grams and words at least this frequent are sent to the executors: at most four and one million.
MIN_GRAM_SHARE, MIN_WORD_SHARE = 2.0**-22, 2.0**-20


def _count_grams(batches: Iterator[pa.RecordBatch]):
    for batch in batches:
        learned = batch.column(1).to_numpy(zero_copy_only=False)
        for grams, rows in gram_chunks(batch.column(0), DEPTH + 1):
            for part, trained in ((grams[learned[rows]], True), (grams[~learned[rows]], False)):
                found, n = np.unique(part, return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.view(np.int64)), pa.array(n), pa.array(n * trained)], names=["gram", "n", "trained"]
                )


def _ln_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for x > 0, by Stirling's series from x + 7 on."""
    shift, z = np.zeros(len(x)), x + 7.0
    for k in range(7):
        shift += np.log(x + k)
    return (z - 0.5) * np.log(z) - z + 0.9189385332046727 + 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - shift


def _ln_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The Krichevsky-Trofimov probability of a sequence with these counts."""
    return _ln_gamma(zeros + 0.5) + _ln_gamma(ones + 0.5) - math.log(math.pi) - _ln_gamma(zeros + ones + 1)


def _decisions(grams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The eight decisions of each gram's last byte: (context, bits so far) as one key, and the bit."""
    context, byte = grams & ~np.uint64(255), grams & np.uint64(255)
    for k in range(8):
        yield context | np.uint64(1 << k) | (byte >> np.uint64(8 - k)), ((byte >> np.uint64(7 - k)) & np.uint64(1)).astype(bool)


class Level(NamedTuple):
    """The nodes of one depth, sorted by key, and how often each saw a zero and a one."""

    nodes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray


def _at_depth(keys: np.ndarray, depth: int) -> np.ndarray:
    return keys & np.uint64((1 << 8 * (depth + 1)) - 1)


def level_of(grams: np.ndarray, n: np.ndarray, depth: int) -> Level:
    keys, bits = (np.concatenate(x) for x in zip(*_decisions(_at_depth(grams, depth))))
    nodes, at = np.unique(keys, return_inverse=True)
    n = np.tile(n.astype(np.float64), 8)
    return Level(nodes, *(np.bincount(at, n * (bits == bit), len(nodes)) for bit in (False, True)))


def _parents(levels: list[Level], first_depth: int) -> list[np.ndarray]:
    return [
        np.searchsorted(above.nodes, _at_depth(level.nodes, first_depth + d)) for d, (above, level) in enumerate(zip(levels, levels[1:]))
    ]


def trust(levels: list[Level], first_depth: int, below: np.ndarray | None = None) -> tuple[list[np.ndarray], np.ndarray]:
    """From the longest contexts up: how much each node trusts its own counts, and the log
    probability that the top nodes give to what they saw. ``below`` is the same for the nodes
    under the last level, summed per node."""
    parents, own = _parents(levels, first_depth), []
    for d in range(len(levels) - 1, -1, -1):
        alone = _ln_kt(levels[d].zeros, levels[d].ones)
        if below is None:
            weighted = alone
            own.insert(0, np.ones(len(alone)))
        else:
            weighted = np.logaddexp(alone, below) - math.log(2)
            own.insert(0, np.exp(alone - math.log(2) - weighted))
        below = np.bincount(parents[d - 1], weighted, len(levels[d - 1].nodes)) if d else weighted
    return own, below


def mix(levels: list[Level], first_depth: int, own: list[np.ndarray], mixed, left) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """From the top down: the probability of a one at each node, mixed over all depths that end there.
    ``mixed`` and ``left`` say, for the nodes above the first level, what is mixed so far and what weight is left."""
    parents, ones = [None, *_parents(levels, first_depth)], []
    for d, level in enumerate(levels):
        if d:
            mixed, left = mixed[parents[d]], left[parents[d]]
        estimate = (level.ones + 0.5) / (level.zeros + level.ones + 1)
        ones.append(mixed + left * estimate)
        mixed, left = mixed + left * own[d] * estimate, left * (1 - own[d])
    return ones, mixed, left


class Trunk(NamedTuple):
    """The nodes above all branches, with what ``mix`` gives for them."""

    levels: list[Level]
    ones: list[np.ndarray]
    mixed: np.ndarray
    left: np.ndarray


def _branch(grams: pd.DataFrame) -> tuple[list[Level], list[np.ndarray], np.ndarray]:
    learned = grams[grams["trained"] > 0]
    keys, n = learned["gram"].to_numpy(np.int64).view(np.uint64), learned["trained"].to_numpy()
    levels = [level_of(keys, n, d) for d in range(STEM, DEPTH + 1)]
    return levels, *trust(levels, STEM)


def _weigh_branches(grams: pd.DataFrame) -> pd.DataFrame:
    levels, _, below = _branch(grams)
    joint = _at_depth(levels[0].nodes, STEM - 1).view(np.int64)
    return pd.DataFrame({"node": joint, "zeros": levels[0].zeros, "ones": levels[0].ones, "below": below})


def _trunk(nodes: pd.DataFrame) -> Trunk:
    nodes = nodes.sort_values("node")
    last = Level(nodes["node"].to_numpy(np.int64).view(np.uint64), nodes["zeros"].to_numpy(), nodes["ones"].to_numpy())
    levels = [last]
    for d in range(STEM - 2, -1, -1):
        keys, at = np.unique(_at_depth(levels[0].nodes, d), return_inverse=True)
        levels.insert(0, Level(keys, *(np.bincount(at, n, len(keys)) for n in levels[0][1:])))
    own, _ = trust(levels, 0, nodes["below"].to_numpy())
    return Trunk(levels, *mix(levels, 0, own, 0.0, 1.0))


def _score_branches(grams: pd.DataFrame, trunk: Trunk) -> pd.DataFrame:
    """Log probability of each gram's last byte after the others: each decision by the longest context that met it."""
    levels, own, _ = _branch(grams)
    above = np.searchsorted(trunk.levels[-1].nodes, _at_depth(levels[0].nodes, STEM - 1))
    ones = trunk.ones + mix(levels, STEM, own, trunk.mixed[above], trunk.left[above])[0]
    total = np.zeros(len(grams))
    for keys, bits in _decisions(grams["gram"].to_numpy(np.int64).view(np.uint64)):
        one, open_ = np.full(len(keys), 0.5), np.arange(len(keys))
        for d in range(DEPTH, -1, -1):
            nodes = (trunk.levels + levels)[d].nodes
            if len(nodes) and len(open_):
                wanted = _at_depth(keys[open_], d)
                at = np.minimum(np.searchsorted(nodes, wanted), len(nodes) - 1)
                met = nodes[at] == wanted
                one[open_[met]] = ones[d][at[met]]
                open_ = open_[~met]
        total += np.log10(np.where(bits, one, 1 - one))
    return pd.DataFrame({"gram": grams["gram"], "n": grams["n"], "log10": total})


def score_grams(grams: DataFrame) -> DataFrame:
    """``gram``, ``n`` and ``log10``, the log probability of the gram's last byte after the others.

    ``grams`` is a written table of distinct grams of ``DEPTH + 1`` bytes: how often each
    occurs (``n``), and how often in the training text (``trained``, may be 0).
    """
    tasks = max(1, -(-grams.count() // GRAMS_PER_TASK))
    stem = F.shiftright("gram", 8).bitwiseAND((1 << 8 * STEM) - 1)
    by_branch = grams.groupBy(F.pmod(F.xxhash64(stem), F.lit(tasks)))
    nodes = by_branch.applyInPandas(_weigh_branches, "node long, zeros double, ones double, below double")
    trunk = _trunk(nodes.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("zeros", "ones", "below"))).toPandas())
    return by_branch.applyInPandas(lambda rows: _score_branches(rows, trunk), "gram long, n long, log10 double")


class Lookup:
    """Finds the values of many keys at once; keys without one give -1 as their place."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.keys, self.values = keys, values
        self.shift = np.uint64(64 - max(8, int(4 * len(keys) + 1).bit_length()))
        self.slots = np.full(1 << (64 - int(self.shift)), -1, np.int32)
        self.slots[self._slot(keys)] = np.arange(len(keys))
        self.order = np.argsort(keys)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def find(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), -1)
        # Slots by hash answer most lookups at once; the rest are searched for.
        at = self.slots[self._slot(keys)]
        missed = np.flatnonzero((self.keys[at] != keys) | (at < 0))
        place = np.searchsorted(self.keys, keys[missed], sorter=self.order)
        place = self.order[np.minimum(place, len(self.keys) - 1)]
        at[missed] = np.where(self.keys[place] == keys[missed], place, -1)
        return at


def _lists(rows: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    """``values``, which stand in the order of ``rows``, as one list per row."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(np.bincount(rows, minlength=n)))), pa.int32()), pa.array(values))


def _score_batches(batches: Iterator[pa.RecordBatch], model):
    known_grams, known_words = model.value
    for batch in batches:
        n = len(batch)
        n_bytes, score, open_rows, open_grams = np.zeros(n, np.int64), np.zeros(n), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for grams, row in gram_chunks(batch.column(1), DEPTH + 1):
            at = known_grams.find(grams)
            found = at >= 0
            n_bytes += np.bincount(row, minlength=n)
            score += np.bincount(row[found], known_grams.values[at[found]], n)
            open_rows.append(row[~found])
            open_grams.append(grams[~found].view(np.int64))
        lists = batch.column(2)
        starts = lists.offsets.to_numpy()
        hashes = lists.values.to_numpy(zero_copy_only=False)[starts[0] : starts[-1]]
        rows = np.repeat(np.arange(n), np.diff(starts))
        at = known_words.find(hashes.view(np.uint64))
        found = at >= 0
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0), pa.array(np.diff(starts).astype(np.int64)),
                pa.array(np.bincount(rows[found], minlength=n).astype(np.int64)),
                pa.array(np.bincount(rows[found], known_words.values[at[found]], n).astype(np.float64)), pa.array(score),
                _lists(rows[~found], hashes[~found], n), _lists(np.concatenate(open_rows), np.concatenate(open_grams), n),
                pa.array(n_bytes),
            ],
            names=["doc_id", "n_words", "n_known", "base", "score", "words", "grams", "n_bytes"],
        )


_SCORED = "doc_id long, n_words long, n_known long, base double, score double, words array<long>, grams array<long>, n_bytes long"


def score_documents(documents: DataFrame, training: Column) -> DataFrame:
    """One row per document row: ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score``, ``score`` and ``bits_per_byte``.

    ``training`` says which documents to learn from. ``score`` is the log10
    probability of the whole text under the context tree, and ``bits_per_byte`` the
    code length that it stands for, per byte and end sign. ``base_score`` is the log10 probability
    of its words and one end sign under smoothed word frequencies, for
    comparison. A null text is the empty text; without training documents every
    bit has probability one half.

    All grams and words of the training text count. The few frequent ones are
    looked up where the text is read; the others are joined by hash, and as none
    of them is frequent, no key is hot.
    """
    spark = documents.sparkSession
    text = ascii_lower(text_or_empty())
    learned = documents.where(training)
    counted = documents.select(text.alias("text"), F.coalesce(training, F.lit(False)).alias("learned")).mapInArrow(
        _count_grams, "gram long, n long, trained long"
    )
    grams = stage(counted.groupBy("gram").agg(F.sum("n").alias("n"), F.sum("trained").alias("trained")), "context_tree", "grams")
    gram_scores = stage(score_grams(grams), "context_tree", "gram_scores")

    hashed = F.transform(words(F.col("text")), lambda word: F.xxhash64(word))
    lowered = learned.select(text.alias("text"))
    vocabulary = stage(
        lowered.select(F.explode(words(F.col("text"))).alias("word")).groupBy(F.xxhash64("word").alias("word")).agg(F.count(F.lit(1)).alias("c")),
        "context_tree", "vocabulary",
    )
    known, total = vocabulary.agg(F.count(F.lit(1)), F.coalesce(F.sum("c"), F.lit(0))).first()
    ends = learned.count()
    total += ends
    denominator = total + 0.1 * (known + bool(ends) + 1)
    log10 = lambda c: F.log10((c + 0.1) / F.lit(denominator))

    n_grams = gram_scores.agg(F.sum("n")).first()[0] or 0
    often = gram_scores.where(F.col("n") >= n_grams * MIN_GRAM_SHARE).select("gram", "log10").toPandas()
    frequent = vocabulary.where(F.col("c") >= total * MIN_WORD_SHARE).select("word", log10(F.col("c"))).toPandas()
    lookup = lambda table: Lookup(table.iloc[:, 0].to_numpy(np.int64).view(np.uint64), table.iloc[:, 1].to_numpy(np.float64))
    model = spark.sparkContext.broadcast((lookup(often), lookup(frequent)))
    scored = stage(
        documents.select(F.col("doc_id").cast("long"), text.alias("text")).select("doc_id", "text", hashed.alias("words"))
        .mapInArrow(lambda b: _score_batches(b, model), _SCORED)
        .withColumn("row", F.monotonically_increasing_id()),
        "context_tree", "scored",
    )
    keyed = lambda column, is_gram: F.transform(column, lambda key: F.struct(F.lit(is_gram).alias("is_gram"), key.alias("key")))
    values = gram_scores.select(F.lit(True).alias("is_gram"), F.col("gram").alias("key"), F.col("log10").alias("value")).union(
        vocabulary.select(F.lit(False), "word", log10(F.col("c")))
    )
    others = (
        scored.select("row", F.inline(F.concat(keyed("words", False), keyed("grams", True)))).join(values, ["is_gram", "key"], "left")
        .groupBy("row").agg(
            F.count_if(~F.col("is_gram") & F.col("value").isNotNull()).alias("known"),
            F.sum(F.when(~F.col("is_gram"), F.coalesce("value", log10(F.lit(0))))).alias("part"),
            F.sum(F.when(F.col("is_gram"), F.col("value"))).alias("rest"),
        )
    )
    none = F.lit(0.0)
    score = F.col("score") + F.coalesce("rest", none)
    return scored.drop("words", "grams").join(others, "row", "left").select(
        "doc_id",
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_known") + F.coalesce("known", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("part", none) + log10(F.lit(ends))).alias("base_score"),
        score.alias("score"),
        (-score / math.log10(2) / F.col("n_bytes")).alias("bits_per_byte"),
    )
