"""The filter audit against plain loops over all orders, in one batch and in many."""

from __future__ import annotations

import re
from itertools import permutations

from made_up_texts import SCHEMA, prose, rows
from pyspark.sql import functions as F

from ledgermatch.llm.filter_audit import audit_filters, count_failures

LABELS = [(i, int(i % 3 == 0), int(i % 4 == 0)) for i in range(0, 40, 2)] + [(4, 1, None), (None, 1, 1)]


def documents() -> list[tuple]:
    """Copies whose smallest id comes first, last or in between, and in several languages."""
    texts = [prose(1, 120), prose(1, 120) + " #", "Ab " * 120, prose(2, 30).upper(), ""]
    copies = [((7 * i) % 31 + 100, texts[i % 5], ("en", "de", None)[i % 3], "s", 0, 0, "x") for i in range(31)]
    return [*rows(), *copies]


def plain(docs: list[tuple]) -> dict[tuple, tuple]:
    good = {i for i, quality, _ in LABELS if quality == 1 and i is not None}
    toxic = {i for i, _, toxic in LABELS if toxic == 1 and i is not None}
    firsts, judged = {}, []
    for doc_id, text, *_ in docs:
        key = float("inf") if doc_id is None else doc_id
        firsts[text or ""] = min(key, firsts.get(text or "", key))
    for doc_id, text, lang, *_ in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": re.search("[#$%&*|]", text),
            "E": (float("inf") if doc_id is None else doc_id) > firsts[text],
        }
        judged.append((lang or "", {f for f, bad in failed.items() if bad}, doc_id in good, doc_id in toxic))
    out, shares = {}, {}
    orders = ["".join(order) for order in permutations("ABCDE")]
    for part in {lang for lang, *_ in judged}:
        own = [doc[1:] for doc in judged if doc[0] == part]
        for order in orders:
            left = own
            for step, f in enumerate(order, 1):
                removed = [doc for doc in left if f in doc[0]]
                left = [doc for doc in left if f not in doc[0]]
                shares[part, f] = shares.get((part, f), 0) + len(removed)
                failing = [doc for doc in own if f in doc[0]]
                out[part, order, step] = (
                    len(left), len(removed), len(failing) - len(removed), sum(doc[0] == {f} for doc in own),
                    sum(doc[1] for doc in removed), sum(doc[2] for doc in removed),
                )
    return {key: (*values, shares[key[0], key[1][key[2] - 1]]) for key, values in out.items()}


def _audit(spark, source, **options):
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    return {tuple(r[:3]): tuple(r[3:]) for r in audit_filters(spark, source, labels, **options).collect()}


def test_every_order_gives_what_plain_loops_give(spark, scratch):
    docs = documents()
    spark.createDataFrame(docs, SCHEMA).repartition(7).write.parquet(f"{scratch}/docs")
    want = plain(docs)
    assert len(want) == 3 * 600
    assert _audit(spark, f"{scratch}/docs") == want
    assert _audit(spark, f"{scratch}/docs", files_per_batch=2) == want


def test_a_smaller_id_in_a_later_file_takes_back_the_count(spark, scratch):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    text, folder = prose(1, 120), f"{scratch}/audit"
    for doc_id, lang in ((9, "en"), (5, "de"), (7, "en")):
        one = spark.createDataFrame([(doc_id, text, lang)], "doc_id long, text string, lang string")
        one.coalesce(1).write.mode("append").parquet(f"{scratch}/docs")
        counts = count_failures(spark, f"{scratch}/docs", labels, folder=folder).select("part", "fails", "n")
        latest = sorted(map(tuple, counts.collect()))
        if doc_id == 9:
            assert latest == [("en", "", 1)]
    assert latest == [("de", "", 1), ("en", "E", 2)]


def test_no_documents_no_rows(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/none")
    assert _audit(spark, f"{scratch}/none") == {}
