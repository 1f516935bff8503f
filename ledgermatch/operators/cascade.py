"""The prioritised rule cascade.

Rules are applied in order. Each rule looks only at rows that no earlier rule
labelled, on both sides. A row gets the rule's name when every one of its key
values is non-null and some still-unlabelled row of the other side carries the
same key values. Rows left at the end are ``Unmatched``. Rows are never paired
one to one: every row whose key is present on the other side is labelled, so
repeated lines are all labelled.

Plan shape, per rule: the eligible rows are aggregated to one row per key
value with "seen on the ledger side" and "seen on the statement side" flags
(a map-side combined aggregate, so a hot key costs one row per task), and the
keys seen on both sides are joined back to the rows. The join is an
equi-join on the rule key; a hot key on the row side is split by adaptive
skew-join handling, and rows that cannot match are spread over partitions by
a salt instead of landing together on the null key. Each rule's output is
written to a staging table, and the next rule reads only the rows that are
still unlabelled there. So a row is shuffled and written until its rule is
found, not once per rule, and the result is one scan over all staging tables,
which jobs may read several times.

A caller that can divide the rows into groups of a known size, with no match across
groups, gets all labels after one shuffle instead: each task then holds a whole
group, and the rules are window functions within it.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch import SIDE_GL, SIDE_SWIFT
from ledgermatch.session import staged

UNMATCHED = "Unmatched"
_SALT_BUCKETS = 4096


@dataclass(frozen=True)
class MatchRule:
    """A named rule: ledger columns paired by position with statement columns."""

    name: str
    gl_columns: tuple[str, ...]
    swift_columns: tuple[str, ...]

    def __post_init__(self) -> None:
        if len(self.gl_columns) != len(self.swift_columns) or not self.gl_columns:
            raise ValueError(f"rule {self.name!r} needs the same, non-zero number of columns per side")


# The three standard matching rules, in priority order. Each pairs a ledger reference
# with a statement reference and also requires equal absolute amount and equal
# mapped account currency.
DEFAULT_RULES: tuple[MatchRule, ...] = (
    MatchRule(
        "Rule 1",
        ("trans_num", "dc_amount", "account_currency"),
        ("transation_reference", "dc_amount", "account_currency"),
    ),
    MatchRule(
        "Rule 2",
        ("external_tx_num", "dc_amount", "account_currency"),
        ("institution_reference", "dc_amount", "account_currency"),
    ),
    MatchRule(
        "Rule 3",
        ("external_tx_num", "dc_amount", "account_currency"),
        ("transation_reference", "dc_amount", "account_currency"),
    ),
)


def usable_rules(rules: Sequence[MatchRule | tuple], gl_columns: Sequence[str], swift_columns: Sequence[str]) -> list[MatchRule]:
    """Rules whose columns exist on both sides; each skipped rule is reported.

    A rule may also be a plain (name, ledger columns, statement columns).
    """
    kept = []
    rules = [r if isinstance(r, MatchRule) else MatchRule(r[0], tuple(r[1]), tuple(r[2])) for r in rules]
    for rule in rules:
        missing_gl = [c for c in rule.gl_columns if c not in gl_columns]
        missing_swift = [c for c in rule.swift_columns if c not in swift_columns]
        if missing_gl or missing_swift:
            warnings.warn(
                f"skipping rule {rule.name!r}: ledger columns missing {missing_gl}, "
                f"statement columns missing {missing_swift}",
                stacklevel=2,
            )
            continue
        kept.append(rule)
    return kept


def _spread(row_identity: Sequence[str]) -> Column:
    # Deterministic, so a retried task routes each row exactly as before.
    return F.pmod(F.xxhash64(*[F.col(c) for c in row_identity]), F.lit(_SALT_BUCKETS)) + F.lit(1)


def _terms(rule: MatchRule) -> list[Column]:
    """The rule's key values, on rows of either side."""
    is_gl = F.col("side") == F.lit(SIDE_GL)
    # A column of the same name on both sides is a key as it is.
    return [F.col(a) if a == b else F.when(is_gl, F.col(a)).otherwise(F.col(b)) for a, b in zip(rule.gl_columns, rule.swift_columns)]


def _label_within_groups(rows: DataFrame, rules: Sequence[MatchRule], label: str, group: str, groups: int) -> DataFrame:
    is_gl = F.col("side") == F.lit(SIDE_GL)
    rows = rows.repartitionById(groups, F.col(group)).withColumn(label, F.lit(None).cast("string"))
    for rule in rules:
        terms = _terms(rule)
        eligible = reduce(and_, (term.isNotNull() for term in terms), F.col(label).isNull())
        # Sorting compares the first column fastest, so that is a hash.
        same_key = Window.partitionBy(F.xxhash64(*terms), *terms, group)
        on_both = F.bool_or(eligible & is_gl).over(same_key) & F.bool_or(eligible & ~is_gl).over(same_key)
        rows = rows.withColumn(label, F.when(eligible & on_both, F.lit(rule.name)).otherwise(F.col(label)))
    return rows.withColumn(label, F.coalesce(F.col(label), F.lit(UNMATCHED)))


def label_cascade(
    gl: DataFrame,
    swift: DataFrame,
    rules: Sequence[MatchRule] = DEFAULT_RULES,
    carry: Sequence[str] | None = None,
    label: str = "matching_rule",
    row_identity: Sequence[str] = ("feed_file_name", "line_no"),
    group: str | None = None,
    groups: int = 1,
) -> DataFrame:
    """Stack both sides with a ``side`` column and label every row.

    ``carry`` lists the columns to keep (those missing on a side come out
    null); rule columns are added as needed. ``None`` keeps every column.
    ``row_identity`` names columns that spread rows which cannot match over
    partitions; it does not affect results.

    With several rules, every rule's rows are written to a staging table and the
    result reads those tables, so its plan doesn't grow with the rules.

    ``group`` names a carried integer column, from 0 to ``groups`` - 1, on which all rows
    that may match agree. Then nothing is staged, and the result is partitioned by it.
    Every group must be small enough for one task to sort.
    """
    kept = usable_rules(rules, gl.columns, swift.columns)
    is_gl = F.col("side") == F.lit(SIDE_GL)

    def narrow(df: DataFrame, rule_columns: set[str]) -> DataFrame:
        if carry is None:
            return df
        wanted = [*carry, *sorted(rule_columns), *row_identity]
        return df.select(*dict.fromkeys(c for c in wanted if c in df.columns))

    rows = narrow(gl, {c for r in kept for c in r.gl_columns}).withColumn("side", F.lit(SIDE_GL)).unionByName(
        narrow(swift, {c for r in kept for c in r.swift_columns}).withColumn("side", F.lit(SIDE_SWIFT)),
        allowMissingColumns=True,
    )
    if group is not None:
        return _label_within_groups(rows, kept, label, group, groups)
    columns = rows.columns
    identity = ["side", *[c for c in row_identity if c in columns]]

    written: list[str] = []
    for i, rule in enumerate(kept):
        terms = {
            gl_col if gl_col == swift_col else f"_r{i}_k{j}": term
            for j, (gl_col, swift_col, term) in enumerate(zip(rule.gl_columns, rule.swift_columns, _terms(rule)))
        }
        keys = list(terms)
        keyed = rows.select(*columns, *(term.alias(key) for key, term in terms.items() if key not in columns))
        eligible = reduce(and_, (F.col(key).isNotNull() for key in keys))

        both_sides = (
            keyed.where(eligible)
            .groupBy(*keys)
            .agg(
                F.max(is_gl.cast("int")).alias("_on_gl"),
                F.max((~is_gl).cast("int")).alias("_on_swift"),
            )
            .where("_on_gl = 1 AND _on_swift = 1")
            .select(*keys, F.xxhash64(*keys).alias("_salt"), F.lit(True).alias("_hit"))
        )
        # The salt is a join key: eligible rows carry the hash of their key,
        # the others a spread value, so unmatchable rows do not all hash to
        # the partition of the null key.
        salted = keyed.withColumn("_salt", F.when(eligible, F.xxhash64(*keys)).otherwise(-_spread(identity)))
        rows = salted.join(both_sides, on=[*keys, "_salt"], how="left").select(
            *columns, F.when(F.col("_hit"), F.lit(rule.name)).alias(label)
        )
        if i < len(kept) - 1:
            rows, path = staged(rows, "cascade", f"after_rule_{i + 1}")
            rows = rows.where(F.col(label).isNull())
            written.append(path)

    if not kept:
        return rows.withColumn(label, F.lit(UNMATCHED))
    rows = rows.withColumn(label, F.coalesce(F.col(label), F.lit(UNMATCHED)))
    if not written:
        return rows
    # Rows without a label went on to a later rule's table.
    _, path = staged(rows, "cascade", f"after_rule_{len(kept)}")
    return rows.sparkSession.read.parquet(*written, path).where(F.col(label).isNotNull())
