"""Both matchers against brute-force Python versions on random small feeds."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgermatch import SIDE_GL, SIDE_SWIFT
from ledgermatch.operators.cascade import DEFAULT_RULES, UNMATCHED, label_cascade
from ledgermatch.operators.strict import REFERENCE_PAIRS, SHARED_TERMS, strict_pairs

# Made-up values from small domains, so that keys collide often; None is included.
REFS = st.sampled_from(["A", "B", "C", None])
AMOUNTS = st.sampled_from([Decimal("1.0000"), Decimal("2.0000"), None])
CCYS = st.sampled_from(["USD", "EUR", None])

GL_ROW = st.tuples(REFS, REFS, AMOUNTS, CCYS)  # trans_num, external_tx_num, dc_amount, account_currency
SW_ROW = st.tuples(REFS, REFS, AMOUNTS, CCYS)  # transation_reference, institution_reference, dc_amount, account_currency

GL_SCHEMA = "line_no long, trans_num string, external_tx_num string, dc_amount decimal(22,4), account_currency string, feed_file_name string"
SW_SCHEMA = "line_no long, transation_reference string, institution_reference string, dc_amount decimal(22,4), account_currency string, feed_file_name string"


def brute_cascade(gl, sw):
    labels_g = [None] * len(gl)
    labels_s = [None] * len(sw)
    picks = [((0, 2, 3), (0, 2, 3)), ((1, 2, 3), (1, 2, 3)), ((1, 2, 3), (0, 2, 3))]
    for rule, (gi, si) in zip(DEFAULT_RULES, picks):
        gk = {tuple(r[i] for i in gi) for r, lab in zip(gl, labels_g) if lab is None and None not in [r[i] for i in gi]}
        sk = {tuple(r[i] for i in si) for r, lab in zip(sw, labels_s) if lab is None and None not in [r[i] for i in si]}
        both = gk & sk
        labels_g = [lab if lab is not None or tuple(r[i] for i in gi) not in both else rule.name for r, lab in zip(gl, labels_g)]
        labels_s = [lab if lab is not None or tuple(r[i] for i in si) not in both else rule.name for r, lab in zip(sw, labels_s)]
    return ([lab or UNMATCHED for lab in labels_g], [lab or UNMATCHED for lab in labels_s])


def _frames(spark, gl, sw):
    g = spark.createDataFrame([(i, *r, "F") for i, r in enumerate(gl)], GL_SCHEMA)
    s = spark.createDataFrame([(i, *r, "S") for i, r in enumerate(sw)], SW_SCHEMA)
    return g, s


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(gl=st.lists(GL_ROW, max_size=8), sw=st.lists(SW_ROW, max_size=8))
def test_cascade_equals_brute_force(spark, gl, sw):
    g, s = _frames(spark, gl, sw)
    got = {(r["side"], r["line_no"]): r["matching_rule"]
           for r in label_cascade(g, s, carry=("line_no",)).collect()}
    want_g, want_s = brute_cascade(gl, sw)
    want = {(SIDE_GL, i): lab for i, lab in enumerate(want_g)}
    want.update({(SIDE_SWIFT, i): lab for i, lab in enumerate(want_s)})
    assert got == want
    # Rows of equal amounts may also be labelled group by group.
    g, s = (df.withColumn("amount_group", F.pmod(F.hash("dc_amount"), F.lit(3))) for df in (g, s))
    grouped = label_cascade(g, s, carry=("line_no", "amount_group"), group="amount_group", groups=3)
    assert {(r["side"], r["line_no"]): r["matching_rule"] for r in grouped.collect()} == want


# (account, amount text, currency) shared terms plus the three references.
STRICT_GL = st.tuples(st.sampled_from(["001", "002", None]), st.sampled_from(["1.00", "1.0", None]), CCYS, REFS, REFS)
STRICT_SW = st.tuples(st.sampled_from(["001", "002", None]), st.sampled_from(["1.00", "1.0", None]), CCYS, REFS, REFS)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(gl=st.lists(STRICT_GL, max_size=8), sw=st.lists(STRICT_SW, max_size=8))
def test_strict_pairs_equal_brute_force(spark, gl, sw):
    g = spark.createDataFrame(
        [(i, a, amt, c, t, x) for i, (a, amt, c, t, x) in enumerate(gl)],
        "line_no long, account_number string, cash_amt string, entity_currency string, trans_num string, external_tx_num string",
    )
    s = spark.createDataFrame(
        [(i, a, amt, c, t, x) for i, (a, amt, c, t, x) in enumerate(sw)],
        "line_no long, nostro_account string, amount string, account_currency string, "
        "transation_reference string, institution_reference string",
    )
    got = Counter(
        (r["gl_line_no"], r["swift_line_no"], r["rule_1"], r["rule_2"], r["rule_3"])
        for r in strict_pairs(g, s, ["line_no"], ["line_no"]).collect()
    )
    want = Counter()
    for i, (ga, gamt, gc, gt, gx) in enumerate(gl):
        for j, (sa, samt, sc, st_ref, si_ref) in enumerate(sw):
            shared = None not in (ga, gamt, gc) and (ga, gamt, gc) == (sa, samt, sc)
            rules = (gt is not None and gt == st_ref, gx is not None and gx == si_ref, gx is not None and gx == st_ref)
            if shared and any(rules):
                want[(i, j, *rules)] += 1
    assert got == want
    assert len(REFERENCE_PAIRS) == 3 and len(SHARED_TERMS) == 3


def test_cascade_labels_do_not_depend_on_partitioning(spark, data_root):
    import os

    from ledgermatch.plans import matching

    folder = os.path.join(data_root, "odd")
    cols = ["side", "feed_file_name", "line_no", "account_number", "matching_rule"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = Counter(tuple(r) for r in matching.cascade_labels(spark, folder).select(*cols).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = Counter(tuple(r) for r in matching.cascade_labels(spark, folder).select(*cols).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_cascade_with_a_hot_key_under_skew_splitting(spark):
    """One key value holds a third of the rows and null keys are common; with
    adaptive skew-join splitting forced on, labels equal the brute force."""
    # Made-up feeds: hot key ("HOT", 1, USD), unmatched noise and null references.
    gl = [("HOT", None, Decimal("1.0000"), "USD")] * 300 + \
         [(f"G{i}", None, Decimal("2.0000"), "USD") for i in range(300)] + [(None, None, Decimal("3.0000"), "USD")] * 300
    sw = [("HOT", None, Decimal("1.0000"), "USD")] * 300 + \
         [(f"G{i}", None, Decimal("2.0000"), "USD") for i in range(0, 300, 2)] + [(None, "X", None, None)] * 300
    conf = {
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    before = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        g, s = _frames(spark, gl, sw)
        got = Counter((r["side"], r["matching_rule"]) for r in label_cascade(g, s, carry=("line_no",)).collect())
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    want_g, want_s = brute_cascade(gl, sw)
    want = Counter([(SIDE_GL, lab) for lab in want_g] + [(SIDE_SWIFT, lab) for lab in want_s])
    assert got == want
