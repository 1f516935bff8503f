"""A toxicity classifier on character n-grams scaled by naive Bayes ratios.

The features are which byte n-grams (3 to 5, A-Z lower-cased) a text contains.
Each is scaled by the logarithm of how much likelier it is in toxic texts than
in others, and a logistic regression is fitted on the scaled features (Wang and
Manning, 2012). Scoring a text takes one table lookup per byte and n.

The sample to learn from is limited per class, so the rarer class weighs more in
it than among all labels. The intercept is corrected for that (King and Zeng,
2001), which keeps scores the same however large the table of labels is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.byte_grams import gram_chunks
from ledgermatch.llm.text import ascii_lower, text_or_empty
from ledgermatch.session import stage

#: Labelled documents to learn from, per class; those with the least id hashes.
MAX_PER_CLASS = 10_000
SIZES = (3, 4, 5)
SLOT_BITS = 20
FEATURES = 4_000


def _slots(grams: np.ndarray, size: int) -> np.ndarray:
    own = grams & np.uint64((1 << 8 * size) - 1)
    return ((own * np.uint64(0x9E3779B97F4A7C15) + np.uint64(size)) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - SLOT_BITS)


def present(texts: pa.Array, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs of row and slot, for slots that are ``wanted`` (a flag for each slot)."""
    found = [np.zeros(0, np.int64)]
    for grams, rows in gram_chunks(texts, max(SIZES)):
        for size in SIZES:
            slots = _slots(grams, size)
            hit = np.flatnonzero(wanted[slots])
            found.append(np.unique(rows[hit] << SLOT_BITS | slots[hit].astype(np.int64)))
    pairs = np.unique(np.concatenate(found))
    return pairs >> SLOT_BITS, pairs & ((1 << SLOT_BITS) - 1)


def _count(batches: Iterator[pa.RecordBatch]):
    everything = np.ones(1 << SLOT_BITS, bool)
    for batch in batches:
        rows, slots = present(batch.column(0), everything)
        toxic = batch.column(1).to_numpy().astype(bool)[rows]
        n = [np.bincount(slots[toxic == c], minlength=1 << SLOT_BITS) for c in (True, False)]
        some = np.flatnonzero(n[0] + n[1])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (some, n[0][some], n[1][some])], names=["slot", "toxic", "other"])


def _pick(batches: Iterator[pa.RecordBatch], wanted: np.ndarray):
    for batch in batches:
        rows, slots = present(batch.column(0), wanted)
        ends = np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column(1), pa.ListArray.from_arrays(pa.array(ends), pa.array(slots))], names=["toxic", "slots"]
        )


def fit_logistic(rows: np.ndarray, columns: np.ndarray, values: np.ndarray, labels: np.ndarray, size: int) -> tuple[np.ndarray, float]:
    """Weights and intercept of a ridge logistic regression on a sparse matrix, by Adam."""
    w, m, v = (np.zeros(size + 1) for _ in range(3))
    rate = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    w[size] = np.log(rate / (1 - rate))
    for step in range(1, 301):
        z = np.bincount(rows, values * w[columns], len(labels)) + w[size]
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels) / len(labels)
        slope = np.append(np.bincount(columns, values * error[rows], size) + 1e-5 * w[:size], error.sum())
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope**2
        w -= 0.05 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    return w[:size], float(w[size])


def learn(documents: DataFrame, labels: DataFrame, training: Column) -> tuple[np.ndarray, float]:
    """The weight of each slot and the intercept, learned from ``labels`` rows where ``training`` holds."""
    usable = labels.where(training & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    labelled = {int(r["toxic"]): r["count"] for r in usable.groupBy("toxic").count().collect()}
    # The logarithm of the odds among all labels over those in the sample.
    toxic_thinned, other_thinned = (max(1.0, labelled.get(c, 0) / MAX_PER_CLASS) for c in (1, 0))
    correction = float(np.log(toxic_thinned / other_thinned))
    chosen = [usable.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_PER_CLASS) for c in (0, 1)]
    sample = stage(
        documents.select("doc_id", ascii_lower(text_or_empty()).alias("text"))
        .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic")),
        "toxicity", "sample",
    )
    counts = sample.mapInArrow(_count, "slot long, toxic long, other long").groupBy("slot").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")
    ).toPandas()
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    weights = np.zeros(1 << SLOT_BITS, np.float32)
    n_toxic, n_other = totals.get(1, 0), totals.get(0, 0)
    if not n_toxic or not n_other:
        return weights, float(np.log((n_toxic + 1) / (n_other + 1))) + correction
    p, q = (counts["toxic"] + 1) / (n_toxic + 2), (counts["other"] + 1) / (n_other + 2)
    ratio = np.log(p / q).to_numpy()
    # The features whose frequencies differ most for their spread.
    spread = np.sqrt(p * (1 - p) / n_toxic + q * (1 - q) / n_other)
    best = np.argsort(-np.abs((p - q) / spread).to_numpy(), kind="stable")[:FEATURES]
    slots = counts["slot"].to_numpy()[best]
    ratios = np.zeros(1 << SLOT_BITS)
    ratios[slots] = ratio[best]
    wanted = np.zeros(1 << SLOT_BITS, bool)
    wanted[slots] = True
    rows = sample.mapInArrow(lambda b: _pick(b, wanted), "toxic int, slots array<long>").toPandas()
    columns = np.concatenate([np.asarray(x, np.int64) for x in rows["slots"]])
    index = np.repeat(np.arange(len(rows)), rows["slots"].map(len))
    place = np.zeros(1 << SLOT_BITS, np.int64)
    place[slots] = np.arange(len(slots))
    w, intercept = fit_logistic(index, place[columns], ratios[columns], rows["toxic"].to_numpy(np.float64), len(slots))
    weights[slots] = w * ratios[slots]
    return weights, intercept + correction


def _score(batches: Iterator[pa.RecordBatch], model):
    weights, intercept = model.value
    wanted = weights != 0
    for batch in batches:
        rows, slots = present(batch.column(1), wanted)
        z = np.bincount(rows, weights[slots], len(batch)) + intercept
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(1 / (1 + np.exp(-np.clip(z, -500, 500))))], names=["doc_id", "score"]
        )


def score_toxicity(documents: DataFrame, labels: DataFrame, training: Column) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: likelier toxic), one row per document row.

    ``training`` picks the rows of ``labels`` to learn from. Labels other than 0
    and 1 are left out. If one class is missing, all texts get the same score. A
    null text is the empty text.
    """
    model = documents.sparkSession.sparkContext.broadcast(learn(documents, labels, training))
    rows = documents.select(F.col("doc_id").cast("long"), ascii_lower(text_or_empty()).alias("text"))
    return rows.mapInArrow(lambda batches: _score(batches, model), "doc_id long, score double")
