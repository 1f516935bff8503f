"""Near-duplicate classes and benchmark passages against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
from made_up_texts import prose

from ledgermatch.llm import decontaminate
from ledgermatch.llm.decontaminate import Item, ItemIndex, NearFingerprints, drop_contaminated, find_passages
from ledgermatch.llm.ngram_join import banding, keep_one_of_each, similar_documents
from ledgermatch.llm.shingles import shingle_hashes


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    size = min(5, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set()


def components(texts: dict[int, str | None], threshold: float) -> dict[int, int]:
    sets, label = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}

    def root(i: int) -> int:
        while label[i] != i:
            i = label[i]
        return i

    ids = sorted(texts)
    for n, i in enumerate(ids):
        for j in ids[:n]:
            if sets[i] and sets[j] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                label[b] = a
    return {i: root(i) for i in ids}


def test_classes_equal_all_pairs(spark):
    rng = random.Random(5)
    texts: list[str | None] = []
    for group in range(12):
        words = prose(group, 150).split()
        for _ in range(rng.randint(1, 12)):
            copy = list(words)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            texts.append(" ".join(copy))
    texts += [None, "", "!", "short text", "Short, text", texts[0], texts[0].upper()]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in similar_documents(table).collect()}
    assert got == components(dict(enumerate(texts)), 0.8)
    kept = {r.doc_id for r in keep_one_of_each(table).collect()}
    assert len(kept) == len(set(got.values())) and {got[i] for i in kept} == set(got.values())


def test_bands_reach_the_wanted_recall():
    for threshold, recall, values in ((0.8, 0.999, 100), (0.5, 0.9, 100), (0.9, 0.99, 64), (1, 0.99, 8), (0.2, 0.9, 10)):
        bands, rows = banding(threshold, recall, values)
        assert 1 - (1 - threshold**rows) ** bands >= recall
        assert bands * rows <= values or rows == 1


def test_odd_and_empty_tables(docs, no_docs):
    assert similar_documents(docs).count() == docs.count()
    assert similar_documents(no_docs).count() == 0
    kept = keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.where("doc_id = 3").count() + kept.where("doc_id IS NULL AND text IS NOT NULL").count() == 1
    assert keep_one_of_each(no_docs).count() == 0


def test_passages_are_found_and_clean_documents_left_alone(spark, docs, no_docs):
    items = [(k, prose(500 + k, 15 + 5 * k)) for k in range(8)] + [(8, None), (9, "too short"), (None, prose(600, 30))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    long_item = items[7][1].split()
    edited = [*long_item[:20], "changed", *long_item[21:]]
    rows = [(k, f"{prose(700 + k, 40)} {items[k][1].upper()}! {prose(800 + k, 40)}") for k in range(8)]
    rows += [(20, f"{items[0][1]} {items[1][1]}"), (21, " ".join(long_item[3:])), (22, " ".join(edited * 2)), (23, prose(900, 3000))]
    rows += [(None, items[2][1]), (24, " ".join(items[3][1].split()[:8]) + " " + prose(901, 50)), (25, items[9][1])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in find_passages(table, benchmark).collect()}
    expected = {(k, k) for k in range(8)} | {(20, 0), (20, 1), (21, 7), (None, 2)}
    # One changed word in fifty leaves a similarity of 41 / 51, just over the threshold.
    assert expected <= set(found) <= expected | {(22, 7)}
    assert found[(3, 3)].first_word == 40 and found[(3, 3)].similarity == 1
    kept = {r.doc_id for r in drop_contaminated(table, benchmark).collect()}
    assert kept & {0, 7, 20, 21, None} == set() and {23, 24, 25} <= kept
    assert find_passages(docs, benchmark).count() == 0 and find_passages(no_docs, benchmark).count() == 0
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_an_item_split_between_two_neighbouring_rows(spark):
    item = prose(510, 30)
    first, rest = " ".join(item.split()[:3]), " ".join(item.split()[3:])
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    rows = [(1, f"{prose(710, 20)} {first}"), (2, f"{rest} {prose(711, 20)}"), (3, first), (4, rest)]
    table = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert {r.doc_id for r in find_passages(table, benchmark, 0.7).collect()} == {2, 4}


def test_an_item_within_a_longer_one(spark):
    longer = prose(520, 100).split()
    items = [(1, " ".join(longer[40:60])), (2, " ".join(longer))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame([(1, f"{prose(720, 20)} {' '.join(longer[30:70])} {prose(721, 20)}")], "doc_id long, text string")
    found = [(r.item_id, r.first_word, r.similarity) for r in find_passages(table, benchmark).collect()]
    assert found == [(1, 30, 1.0)]
    assert drop_contaminated(table, benchmark).count() == 0


def test_passages_just_over_the_least_similarity_are_found():
    rng = np.random.default_rng(1)
    items = [(k, rng.integers(0, 2**64, 100, dtype=np.uint64)) for k in range(1000)]
    index = ItemIndex([Item(k, words, np.unique(shingle_hashes(words)), np.ones(96)) for k, words in items], 1000, 0.8)
    found = 0
    for k, words in items:
        # Ten new words at one end leave 86 of 96 shingles, a similarity of 86 / 106.
        text = np.concatenate((rng.integers(0, 2**64, 10, dtype=np.uint64), words[10:]))
        found += k in index.search(text, shingle_hashes(text))
    assert found >= 997


def test_blocks_find_what_a_full_comparison_finds():
    rng = np.random.default_rng(2)
    prints = rng.integers(0, 2**64, 300, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, k, replace=False)) for k in range(30) for _ in range(20)]
    asked = prints[np.arange(600) % 300] ^ np.array(flips, np.uint64)
    for radius in (0, 7, 19):
        found = set(zip(*(x.tolist() for x in NearFingerprints(prints, radius).find(asked))))
        near = np.bitwise_count(asked[:, None] ^ prints) <= radius
        assert found == set(zip(*(x.tolist() for x in np.nonzero(near))))


def test_results_do_not_depend_on_the_number_of_passes(spark, monkeypatch):
    rng = random.Random(8)
    phrases = [prose(540 + k, 12) for k in range(6)]
    # Made-up items that share phrases, some nested in others, some repeated.
    items = [" ".join([prose(560 + k, rng.randint(5, 30)), *rng.sample(phrases, 2)]) for k in range(30)] + [phrases[0]] * 2
    benchmark = spark.createDataFrame([(k, text) for k, text in enumerate(items)], "item_id long, text string")
    rows = []
    for k in range(60):
        words = f"{rng.choice(phrases)} {rng.choice(items)} {rng.choice(phrases)}".split()
        for _ in range(rng.randint(0, 2)):
            words[rng.randrange(len(words))] = "changed"
        rows.append((k, " ".join(words)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    once = sorted(map(tuple, find_passages(table, benchmark).collect()))
    monkeypatch.setattr(decontaminate, "WORDS_PER_PASS", 60)
    monkeypatch.setattr(decontaminate, "WORDS_AT_ONCE", 50)
    assert len(once) > 60 and once == sorted(map(tuple, find_passages(table, benchmark).collect()))


def test_links_are_counted_between_all_similar_texts(spark):
    rng = random.Random(6)
    texts = []
    for group, copies in enumerate((2, 3, 12, 60)):
        words = prose(530 + group, 150).split()
        for _ in range(copies):
            copy = list(words)
            for _ in range(rng.randint(1, 4)):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    expected = {i: sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for i, a in enumerate(sets)}
    table = spark.createDataFrame([*enumerate(texts), (100, texts[5]), (101, None)], "doc_id long, text string")
    assert {r.doc_id: r.n_links for r in similar_documents(table).collect()} == expected | {100: expected[5], 101: 0}
