"""Token stores by round trip, mixtures by their weights."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgermatch.llm.mixing import find_exponent, mix_sources
from ledgermatch.llm.token_store import Encoder, build_hash, find_slots, write_tokens

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("width", [2, 4])
def test_pieces_encode_like_whole_texts(width):
    with open(PATH, encoding="utf-8") as f:
        encoder = Encoder(f.read(), width)
    whole = Tokenizer.from_file(PATH)
    texts = ["", " ", "a  b\n\n c\t d's we'll  ", "\x1fa\x1c b\x85c d  e　f", "x<|endoftext|> y", "Ünï 12 34!? \r\n\r\nz", "\n b \n",
             "Don't 'tis (so-called) x_y, Čapek's ÀÉ÷×. end...' ' a' ŉ ß?! ǅ ʼn"]
    for text in texts:
        ids = np.array(whole.encode(text, add_special_tokens=False).ids, f"<u{width}")
        assert encoder.encode(text) == ids.tobytes(), text


def test_perfect_hash_is_minimal():
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 2**63, (2, 5000), dtype=np.uint64)
    sizes, bits, slot = build_hash(a, b)
    assert sorted(slot) == list(range(5000))
    assert (find_slots(a, b, sizes, bits) == slot).all()


@pytest.mark.parametrize("end_id, id_bytes", [(2, 2), (70_000, 4)])
def test_store_returns_every_document(docs, no_docs, spark, end_id, id_bytes):
    store = write_tokens(docs, PATH, end_id)
    got = store.read(store.keys()).orderBy("start").collect()
    whole = Tokenizer.from_file(PATH)
    pack = lambda text: np.array([*whole.encode(text or "", add_special_tokens=False).ids, end_id], "<u4").tobytes()
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    start = 0
    assert len(got) == len(rows)
    for r, g in zip(rows, got):
        ids = pack(r.text)
        assert (g.doc_id, g.start, g.n_tokens, bytes(g.ids)) == (r.doc_id, start, len(ids) // 4, ids)
        start += g.n_tokens
    files = spark.read.format("binaryFile").load(f"{store.folder}/ids")
    assert files.selectExpr("sum(length)").first()[0] == id_bytes * start
    missing = store.read(spark.createDataFrame([(10**6,), (5,)], "doc_id long")).collect()
    assert [r.doc_id for r in missing] == [5] and bytes(missing[0].ids) == pack(next(r.text for r in rows if r.doc_id == 5))
    empty = write_tokens(no_docs, PATH, end_id)
    assert empty.read(empty.keys()).count() == 0


def test_exponent_meets_limit_and_entropy(spark):
    shares = spark.createDataFrame([(0.5,), (0.3,), (0.15,), (0.05,)], "share double")
    exponent, _ = find_exponent(shares, max_repeats=2.0)
    assert abs((0.5 / 0.05) ** (1 - exponent) - 2) < 1e-4
    exponent, _ = find_exponent(shares, max_repeats=100.0, target_entropy=1.3)
    weights = np.array([0.5, 0.3, 0.15, 0.05]) ** exponent
    weights /= weights.sum()
    assert abs(-(weights * np.log(weights)).sum() - 1.3) < 1e-4


def test_mixture_draws_all_documents_and_repeats_small_sources(spark, docs, no_docs):
    rows = [(i, "one two three", "big" if i % 10 else "small") for i in range(20000)]
    many = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn = mix_sources(many, max_repeats=1.5)
    times = Counter(r.doc_id for r in drawn.collect())
    assert len(times) == 20000
    small = sum(n for i, n in times.items() if i % 10 == 0) / 2000
    big = sum(n for i, n in times.items() if i % 10) / 18000
    assert big == 1 and abs(small - 1.5) < 0.03
    half = mix_sources(many, budget_tokens=40000)
    assert abs(half.count() - 10000) < 500
    mixed = mix_sources(docs)
    assert mixed.select(docs.columns).distinct().count() == docs.distinct().count() and mixed.count() >= docs.count()
    assert mix_sources(no_docs).count() == 0


def test_mixture_is_repeatable(docs):
    draw = lambda: sorted(map(str, mix_sources(docs).select("doc_id", "epoch", "block_order").collect()))
    assert draw() == draw()
