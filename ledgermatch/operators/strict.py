"""The strict any-rule matcher.

A ledger row and a statement row pair when the ledger's mapped account number
equals the statement's ``nostro_account``, the raw amount texts are equal,
the ledger's own currency equals the statement's mapped currency, and any of
the three standard matching rules holds. Each side then gives one ``Matched`` row per
pair its row is in, or one ``Unmatched`` row.

Plan shape: the three rules share the account, amount-text and currency
terms, so each rule is one equi-join on all of its terms, including its
reference pair. Join ``r`` keeps only pairs for which no earlier rule holds,
so every pair comes out exactly once without row ids and no join ever
compares all rows that merely share an account and amount. Unpaired rows are
found with one anti-join per side against the paired lines when lines have
an identity, else with three anti-joins, one per rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch import SIDE_GL, SIDE_SWIFT
from ledgermatch.session import stage

MATCHED = "Matched"
UNMATCHED = "Unmatched"
SCOPE_CURRENCY = "USD"

# (ledger reference, statement reference) of the three standard matching rules, in order.
REFERENCE_PAIRS = (
    ("trans_num", "transation_reference"),
    ("external_tx_num", "institution_reference"),
    ("external_tx_num", "transation_reference"),
)

# Terms shared by every rule: (ledger column, statement column).
SHARED_TERMS = (
    ("account_number", "nostro_account"),
    ("cash_amt", "amount"),
    ("entity_currency", "account_currency"),
)


def scope_gl(gl: DataFrame, currency: str = SCOPE_CURRENCY) -> DataFrame:
    """Ledger rows whose mapped currency is ``currency`` or null (unmapped rows stay)."""
    return gl.where(F.col("account_currency").isNull() | (F.col("account_currency") == currency))


def scope_swift(swift: DataFrame, currency: str = SCOPE_CURRENCY) -> DataFrame:
    """Statement rows whose mapped currency is ``currency``; unmapped rows drop out."""
    return swift.where(F.col("account_currency") == currency)


def _rule_holds(rule: int) -> Column:
    gl_ref, swift_ref = REFERENCE_PAIRS[rule]
    return F.coalesce(F.col(f"g_{gl_ref}") == F.col(f"s_{swift_ref}"), F.lit(False))


def _condition(rule: int) -> Column:
    gl_ref, swift_ref = REFERENCE_PAIRS[rule]
    cond = F.col(f"g_{gl_ref}") == F.col(f"s_{swift_ref}")
    for gl_col, swift_col in SHARED_TERMS:
        cond = cond & (F.col(f"g_{gl_col}") == F.col(f"s_{swift_col}"))
    return cond


def _prefixed(df: DataFrame, columns: list[str], prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(f"{prefix}{c}") for c in columns])


def strict_pairs(gl: DataFrame, swift: DataFrame, gl_cols: list[str], swift_cols: list[str]) -> DataFrame:
    """Every pairing (ledger row, statement row), each exactly once.

    Output columns are ``gl_<c>`` for ``c`` in ``gl_cols``, ``swift_<c>`` for
    ``c`` in ``swift_cols``, and ``rule_1`` .. ``rule_3``.
    """
    need_gl = sorted({*gl_cols, *(p[0] for p in REFERENCE_PAIRS), *(t[0] for t in SHARED_TERMS)})
    need_swift = sorted({*swift_cols, *(p[1] for p in REFERENCE_PAIRS), *(t[1] for t in SHARED_TERMS)})
    g = _prefixed(gl, need_gl, "g_")
    s = _prefixed(swift, need_swift, "s_")
    parts = []
    for rule in range(len(REFERENCE_PAIRS)):
        joined = g.join(s, _condition(rule), "inner")
        for earlier in range(rule):
            joined = joined.where(~_rule_holds(earlier))
        parts.append(
            joined.select(
                *[F.col(f"g_{c}").alias(f"gl_{c}") for c in gl_cols],
                *[F.col(f"s_{c}").alias(f"swift_{c}") for c in swift_cols],
                *[_rule_holds(r).alias(f"rule_{r + 1}") for r in range(len(REFERENCE_PAIRS))],
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def shared_keys(gl: DataFrame, swift: DataFrame, columns: list[str]) -> DataFrame:
    """The lines of both sides that pair, without their pairs: ``side``, ``columns``, ``rule`` and ``key``.

    A line comes once per rule whose terms (``key``) some line of the other side
    shares. A key with many lines on both sides so costs their sum, not their product.
    """

    def keyed(df: DataFrame, side: str, column: int) -> DataFrame:
        terms = [F.struct(*(F.col(t[column]).alias(f"t{i}") for i, t in enumerate((pair, *SHARED_TERMS)))) for pair in REFERENCE_PAIRS]
        rows = df.select(F.lit(side).alias("side"), *columns, F.posexplode(F.array(*terms)).alias("rule", "key"))
        return rows.dropna(subset=[f"key.t{i}" for i in range(len(SHARED_TERMS) + 1)])

    both = stage(keyed(gl, SIDE_GL, 0).unionByName(keyed(swift, SIDE_SWIFT, 1)), "strict", "keys")
    on = lambda side: F.max((F.col("side") == side).cast("int"))
    shared = both.groupBy("rule", "key").agg(on(SIDE_GL).alias("_gl"), on(SIDE_SWIFT).alias("_swift")).where("_gl = 1 AND _swift = 1")
    return both.join(shared.select("rule", "key"), ["rule", "key"])


def _unpaired(left: DataFrame, right: DataFrame, left_is_gl: bool) -> DataFrame:
    """Rows of ``left`` that no rule pairs with any row of ``right``."""
    out = left
    for rule in range(len(REFERENCE_PAIRS)):
        terms = [REFERENCE_PAIRS[rule], *SHARED_TERMS]
        if not left_is_gl:
            terms = [(b, a) for a, b in terms]
        keys = right.select(*[F.col(rc).alias(f"_k{i}") for i, (_, rc) in enumerate(terms)]).distinct()
        cond = None
        for i, (lc, _) in enumerate(terms):
            term = F.col(lc) == F.col(f"_k{i}")
            cond = term if cond is None else cond & term
        out = out.join(keys, cond, "left_anti")
    return out


def label_strict(
    gl: DataFrame,
    swift: DataFrame,
    columns: list[str],
    status: str = "match_status",
    line_identity: list[str] | None = None,
) -> DataFrame:
    """Both sides labelled ``Matched`` (once per pair) or ``Unmatched``, stacked with ``side``.

    ``columns`` must exist on both sides and are carried to the output. When
    ``line_identity`` names columns that identify a line up to exact copies
    (copies pair alike), unpaired rows are found with one anti-join per side
    against the paired lines instead of one per rule.
    """
    identity = list(line_identity or [])
    carried = list(dict.fromkeys([*columns, *identity]))
    # Written once: both sides' matched rows and paired lines read the pairs.
    pairs = stage(strict_pairs(gl, swift, carried, carried), "strict", "pairs")
    gl_matched = pairs.select(
        F.lit(SIDE_GL).alias("side"), *[F.col(f"gl_{c}").alias(c) for c in columns], F.lit(MATCHED).alias(status)
    )
    swift_matched = pairs.select(
        F.lit(SIDE_SWIFT).alias("side"), *[F.col(f"swift_{c}").alias(c) for c in columns], F.lit(MATCHED).alias(status)
    )
    if identity:
        gl_paired = pairs.select(*[F.col(f"gl_{c}").alias(c) for c in identity]).distinct()
        swift_paired = pairs.select(*[F.col(f"swift_{c}").alias(c) for c in identity]).distinct()
        gl_unpaired = gl.join(gl_paired, identity, "left_anti")
        swift_unpaired = swift.join(swift_paired, identity, "left_anti")
    else:
        gl_unpaired = _unpaired(gl, swift, left_is_gl=True)
        swift_unpaired = _unpaired(swift, gl, left_is_gl=False)
    gl_open = gl_unpaired.select(F.lit(SIDE_GL).alias("side"), *columns, F.lit(UNMATCHED).alias(status))
    swift_open = swift_unpaired.select(F.lit(SIDE_SWIFT).alias("side"), *columns, F.lit(UNMATCHED).alias(status))
    return gl_matched.unionByName(gl_open).unionByName(swift_matched).unionByName(swift_open)
