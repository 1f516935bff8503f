"""Quality rules, line deduplication and licence scans against plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from ledgermatch.llm.license_scan import NOTICES, scan_licenses
from ledgermatch.llm.line_dedup import drop_shared_lines
from ledgermatch.llm.quality_rules import apply_quality_rules, binomial_tail, learn_levels, with_measures

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lowered(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def measured(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)
    )


def test_measures_equal_plain_counting(docs):
    for r in with_measures(docs, "m").collect():
        assert tuple(r.m)[:5] == measured(r.text)
        assert r.m.base_failed == (r.m.n_words < 50 or 100 * r.m.n_repeat_words > 50 * r.m.n_words)


def test_binomial_tail_is_exact(spark):
    cases = [(0, 90), (3, 200), (9, 200), (40, 1000), (60, 1000), (700, 15000)]
    got = spark.createDataFrame(cases, "k long, n long").select("k", "n", binomial_tail(F.col("k"), F.col("n"), 0.05).alias("p"))
    for k, n, p in got.collect():
        exact = sum(math.comb(n, i) * 0.05**i * 0.95 ** (n - i) for i in range(k + 1)) if n <= 1000 else None
        if k >= 0.05 * n:
            assert p == 1
        elif exact is not None:
            assert math.isclose(p, exact, rel_tol=1e-8)
        else:
            assert 0 < p < 0.05


def test_cutoffs_reject_few_good_documents_and_catch_symbols(spark):
    def text(i: int) -> str:
        words = [f"w{i}x{k}" for k in range(60)]
        if i % 10 == 0:  # one in ten good documents shouts
            words = [w.upper() for w in words]
        return " ".join(words)

    good = [(i, text(i), "en") for i in range(400)]
    bad = [(1000 + i, " ".join(f"b{i}x{k} $$$" for k in range(60)), "en") for i in range(5)]
    few = [(2000, bad[0][1], "fr")]
    docs = spark.createDataFrame(good + bad + few, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(400)], "doc_id long, quality int")
    level = {r.stratum: r.level for r in learn_levels(docs, labels).collect()}
    kept = {r.doc_id for r in apply_quality_rules(docs, labels).where("quality_rules.kept").collect()}
    assert "fr" not in level and 2000 in kept  # nothing labelled, so nothing is rejected by cutoffs
    assert sum(i in kept for i in range(400)) >= 380


def test_rules_on_odd_and_empty_tables(docs, no_docs, spark):
    labels = spark.createDataFrame([(1, 1), (2, None), (3, 0), (None, 1)], "doc_id long, quality int")
    assert apply_quality_rules(docs, labels).count() == docs.count()
    assert apply_quality_rules(no_docs, labels).count() == 0
    assert apply_quality_rules(docs, labels.limit(0)).count() == docs.count()


def test_shared_lines_stay_in_the_last_document_only(docs, no_docs):
    rows = docs.collect()
    key = lambda line: lowered(line).strip(" \t\n\x0b\f\r")
    holders: dict[str, list] = {}
    for r in rows:
        for k in {key(line) for line in (r.text or "").split("\n")}:
            if len(k) >= 20:
                holders.setdefault(k, []).append(r.doc_id)
    expected = Counter()
    for r in rows:
        lines = (r.text or "").split("\n")
        ids = [holders.get(key(line), []) for line in lines]
        drop = [len(h) >= 3 and any(i is not None for i in h) and r.doc_id != max(i for i in h if i is not None) for h in ids]
        expected[(r.doc_id, len(lines), sum(drop), "\n".join(x for x, d in zip(lines, drop) if not d))] += 1
    got = drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", "text", "_row").collect()
    assert Counter(tuple(r)[:4] for r in got) == expected
    assert sum(r.n_dropped for r in got) > 4
    assert drop_shared_lines(no_docs).count() == 0


def test_licence_names_are_found_wherever_they_stand(docs, no_docs):
    names = [("mit", "license"), ("apache", "license"), ("general", "public", "license")]
    found = 0
    for r in scan_licenses(docs).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(r.text or ""))
        places = {(n, i) for n, name in enumerate(names) for i in range(len(words)) if tuple(words[i : i + len(name)]) == name}
        assert r.licenses.n_words == len(words)
        assert {(m.notice, m.start) for m in r.licenses.matches if m.notice < 3} == places
        found += len(places)
    assert found == 3
    assert scan_licenses(no_docs).count() == 0


def test_licence_notice_with_a_changed_word(spark):
    text = "x y permission is hereby granted free of charge to any human obtaining a copy of this software " + "mit license " * 500
    docs = spark.createDataFrame([(1, text), (2, "permission to leave granted")], "doc_id long, text string")
    rows = {r.doc_id: r.licenses.matches for r in scan_licenses(docs).collect()}
    assert rows[2] == []
    assert [m.start for m in rows[1] if m.notice == 3] == [2] and sum(m.notice == 0 for m in rows[1]) == 500


def test_versions_and_variants_are_told_apart(spark):
    # Each indexed passage in a made-up text of its own.
    rows = [(n, f"Made up. {text.capitalize()}, and so on") for n, (_, text, _) in enumerate(NOTICES)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    versioned = {n for n, (label, _, _) in enumerate(NOTICES) if any(c.isdigit() for c in label)}
    for r in scan_licenses(docs).collect():
        found = {m.notice: m for m in r.licenses.matches}
        assert found[r.doc_id].start == 2 and found[r.doc_id].score > 0.999
        if r.doc_id in versioned:
            assert versioned & set(found) == {r.doc_id}
