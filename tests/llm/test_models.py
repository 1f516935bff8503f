"""Language model and classifiers: exact identities and held-out accuracy."""

from __future__ import annotations

import functools
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgermatch.llm import context_tree, toxicity
from ledgermatch.llm.context_tree import DEPTH, score_documents
from ledgermatch.llm.quality_classifier import score_quality
from ledgermatch.llm.text import bucket_of
from ledgermatch.llm.toxicity import score_toxicity


def plain_context_tree(texts: list[bytes]):
    """Probability of a byte after four others, by a recursion over plain dictionaries of counts."""
    counts: dict[tuple, list[int]] = {}
    for text in texts:
        padded = b"\xff" * DEPTH + text + b"\xff"
        for i in range(DEPTH, len(padded)):
            bits = f"{padded[i]:08b}"
            for depth in range(DEPTH + 1):
                for k in range(8):
                    counts.setdefault((padded[i - depth : i], bits[:k]), [0, 0])[int(bits[k])] += 1

    def log_alone(node) -> float:
        zeros, ones = counts[node]
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.log(math.pi) - math.lgamma(zeros + ones + 1)

    @functools.cache
    def log_weighted(node) -> float:
        if len(node[0]) == DEPTH:
            return log_alone(node)
        longer = sum(log_weighted((bytes([c]) + node[0], node[1])) for c in range(256) if (bytes([c]) + node[0], node[1]) in counts)
        return np.logaddexp(log_alone(node), longer) - math.log(2)

    def one(context: bytes, bits: str, depth: int = 0) -> float:
        node = (context[DEPTH - depth :], bits)
        if node not in counts:
            return 0.5
        estimate = (counts[node][1] + 0.5) / (sum(counts[node]) + 1)
        if depth == DEPTH or (context[DEPTH - depth - 1 :], bits) not in counts:
            return estimate
        own = math.exp(log_alone(node) - math.log(2) - log_weighted(node))
        return own * estimate + (1 - own) * one(context, bits, depth + 1)

    def log10(context: bytes, byte: int) -> float:
        bits = f"{byte:08b}"
        ones = [one(context, bits[:k]) for k in range(8)]
        return sum(math.log10(p if bit == "1" else 1 - p) for p, bit in zip(ones, bits))

    return log10


@pytest.mark.parametrize("per_task", [3, 10**6])
def test_scores_equal_a_plain_context_tree(spark, monkeypatch, per_task):
    monkeypatch.setattr(context_tree, "GRAMS_PER_TASK", per_task)
    texts = ["the cat sat on the mat", "the dog sat, the cat ran", "", "éa", "the hat on the cat", None, "zz qq"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    log10 = plain_context_tree([t.encode() for t in texts[:5]])
    expected = {}
    for i, text in enumerate(texts):
        padded = b"\xff" * DEPTH + (text or "").encode() + b"\xff"
        expected[i] = sum(log10(padded[k - DEPTH : k], padded[k]) for k in range(DEPTH, len(padded)))
    for share in (2.0**-22, 0.05):  # all grams are frequent, few are
        monkeypatch.setattr(context_tree, "MIN_GRAM_SHARE", share)
        got = {r.doc_id: r.score for r in score_documents(table, F.col("doc_id") < 5).collect()}
        assert got == pytest.approx(expected, rel=1e-9)


def test_next_byte_probabilities_sum_to_one(spark):
    contexts = [b"the ", b"zzzz", b"\xff\xff\xff\xff", b"xthe"]
    rows = [(int.from_bytes(c + bytes([b]), "big"), 1, 3 * (b % 50 == 7 and c[0] < 122)) for c in contexts for b in range(256)]
    scores = context_tree.score_grams(spark.createDataFrame(rows, "gram long, n long, trained long"))
    sums = scores.groupBy(F.shiftright("gram", 8)).agg(F.sum(F.pow(F.lit(10.0), "log10"))).collect()
    assert len(sums) == 4 and all(abs(total - 1) < 1e-9 for _, total in sums)


def test_scores_and_word_model(docs, no_docs):
    training = bucket_of("doc_id", 10) != 0
    rows = docs.withColumn("t", training).collect()
    split = lambda text: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")) + [None]
    counts = Counter(w for r in rows if r.t for w in split(r.text))
    total, distinct = sum(counts.values()), len(counts)
    expected = Counter()
    for r in rows:
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in split(r.text))
        expected[(r.doc_id, len(split(r.text)), sum(counts[w] > 0 for w in split(r.text)), round(base, 4))] += 1
    got = score_documents(docs, training).collect()
    assert Counter((g.doc_id, g.n_tokens, g.n_known, round(g.base_score, 4)) for g in got) == expected
    assert {g.train_tokens for g in got} == {total} and all(g.score < 0 for g in got)
    assert score_documents(no_docs, training).count() == 0


@pytest.fixture(scope="module")
def tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    return [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")]


def ranked(scored, labels, label: str) -> float:
    """Probability that a held-out document of class 1 scores higher than one of class 0."""
    rows = scored.join(labels, "doc_id").select("score", label).collect()
    ones, zeros = ([r[0] for r in rows if r[1] == c] for c in (1, 0))
    return float(np.mean([(a > b) + (a == b) / 2 for a in ones for b in zeros]))


def test_toxicity_on_held_out_documents(tables, docs, no_docs):
    documents, labels = tables
    held = bucket_of("doc_id", 5) == 0
    scored = score_toxicity(documents, labels, ~held).where(held)
    assert ranked(scored, labels, "toxic") > 0.9
    assert score_toxicity(docs, labels, ~held).where("score between 0 and 1").count() == docs.count()
    assert score_toxicity(no_docs, labels.limit(0), ~held).count() == 0


def test_toxic_share_does_not_depend_on_the_sample_size(spark, monkeypatch):
    # Made-up texts: of those with the first word 3 in 10 are toxic, with the second 9 in 10, with the third 1 in 50.
    groups = [("marigold", 200, 60), ("thistle", 50, 45), ("juniper", 750, 15)]
    rows = [(f"{word} {word}", int(k < toxic)) for word, n, toxic in groups for k in range(n)]
    table = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, toxic int").cache()
    predicted = lambda: score_toxicity(table.drop("toxic"), table.drop("text"), F.lit(True)).where("score >= 0.5").count()
    assert predicted() == 50
    monkeypatch.setattr(toxicity, "MAX_PER_CLASS", 100)
    assert predicted() == 50


def test_quality_on_held_out_documents(tables, docs, no_docs):
    documents, labels = tables
    held = bucket_of("doc_id", 3) == 1
    scored = score_quality(documents, labels, ~held, out="score").where(held)
    assert ranked(scored.drop("n_chars"), labels, "quality") > 0.9
    right = scored.join(labels, "doc_id").groupBy("quality").agg(F.avg((F.round("score") == F.col("quality")).cast("int")))
    shares = dict(right.collect())
    assert shares[0] >= 0.9 and shares[1] >= 0.95
    assert score_quality(docs, labels, ~held).where("quality_score between 0 and 1").count() == docs.count()
    assert score_quality(no_docs, labels, ~held).count() == 0
