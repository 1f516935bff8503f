"""Mixing sources to target weights by temperature.

A source with share ``p`` of all tokens gets a weight proportional to
``p ** t``. At ``t = 1`` sources keep their shares, at ``t = 0`` all weigh the
same. The exponent is found by repeated section of [0, 1]: the smallest one at
which the mixture's entropy isn't above a target and no source repeats more
often than a limit. Every pass evaluates 32 cells at once, which is five
halvings, in one aggregate over the table of sources.

Weights turn into whole passes (epochs) over a source and one part of a pass.
Documents fall into a fixed number of blocks per source by hash. Each epoch has
its own order of the blocks, and the last, partial one takes blocks in that
order until its token budget is spent; the block in which it ends gives a part
of its documents, again by hash. So each document's fate follows from a small
table of blocks, and texts are neither sorted nor gathered.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.llm.text import fresh, text_or_empty, words
from ledgermatch.session import stage

CELLS = 32
PASSES = 5


def find_exponent(
    shares: DataFrame, max_repeats: float, target_entropy: float | None = None, passes_at_one: float | None = None
) -> tuple[float, float]:
    """The exponent, and the factor that turns ``share ** (exponent - 1)`` into passes.

    ``shares`` has a column ``share``. ``passes_at_one`` is the budget as a
    multiple of all tokens; without it the budget is the least that passes
    every source once. ``target_entropy`` is in nats.
    """
    low, high, scale = 0.0, 1.0, 1.0
    for _ in range(PASSES):
        grid = [low + (high - low) * i / CELLS for i in range(CELLS + 1)]
        t, p = F.col("t"), F.col("share")
        found = (
            shares.withColumn("t", F.explode(F.array(*map(F.lit, grid))))
            .groupBy("t")
            .agg(
                F.sum(F.pow(p, t)).alias("z"),
                F.sum(F.pow(p, t) * F.ln(p)).alias("s"),
                F.max(F.pow(p, t - 1)).alias("most"),
                F.min(F.pow(p, t - 1)).alias("least"),
            )
            .orderBy("t")
            .collect()
        )
        for i, row in enumerate(found):
            scale = 1 / row.least if passes_at_one is None else passes_at_one / row.z
            entropy = math.log(row.z) - row.t * row.s / row.z
            fits = scale * row.most <= max_repeats * (1 + 1e-12)
            if (fits and (target_entropy is None or entropy <= target_entropy + 1e-12)) or i == len(found) - 1:
                low, high = found[max(i - 1, 0)].t, row.t
                break
    return high, scale


def mix_sources(
    documents: DataFrame,
    max_repeats: float = 2.0,
    target_entropy: float | None = None,
    budget_tokens: int | None = None,
    blocks: int = 128,
    seed: int = 0,
    source: str = "source",
    epoch: str = "epoch",
    order: str = "block_order",
) -> DataFrame:
    """The documents as drawn for the mixture: one row per document and epoch.

    ``epoch`` counts from 1; reading by (``epoch``, ``order``) gives each epoch
    its own permutation of blocks. Tokens are words plus one per document, so
    empty texts count too. Without ``budget_tokens`` every document is drawn at
    least once and small sources up to ``max_repeats`` times. With it, sources
    can be drawn in part. A budget that no exponent fits within the limit takes
    the sources' own shares. A null source is a source of its own; repeated
    rows are drawn alike. Input columns called as the two new ones are replaced.
    """
    block, draw, src, whole, part = fresh(documents, "_block", "_draw", "_source", "_whole", "_part")
    mixed = F.xxhash64(F.lit(seed), "doc_id", "text")
    rows = documents.withColumns({
        block: F.pmod(mixed, F.lit(blocks)).cast("int"),
        draw: F.pmod(F.xxhash64(mixed), F.lit(1 << 30)) / float(1 << 30),
    })
    sizes = stage(
        rows.select(F.col(source).alias(src), block, (F.size(words(text_or_empty())) + 1).alias("n"))
        .groupBy(src, block).agg(F.sum("n").alias("tokens")),
        "mixing", "blocks",
    )
    totals = sizes.groupBy(src).agg(F.sum("tokens").alias("of_source"))
    total = totals.agg(F.sum("of_source")).first()[0]
    if total is None:
        return documents.withColumns({epoch: F.lit(1), order: F.lit(0).cast("long")})
    exponent, scale = find_exponent(
        totals.select((F.col("of_source") / total).alias("share")),
        max_repeats, target_entropy, budget_tokens and budget_tokens / total,
    )
    passes: Column = F.round(scale * F.pow(F.col("of_source") / total, F.lit(exponent - 1)), 9)
    # A source has at most `blocks` rows here, whatever its size.
    by_source = Window.partitionBy(src)
    last = F.xxhash64(F.lit(seed), F.floor("passes") + 1, src, block)
    before = F.sum("tokens").over(by_source.orderBy(last, block).rowsBetween(Window.unboundedPreceding, -1))
    plan = (
        sizes.withColumn("of_source", F.sum("tokens").over(by_source))
        .withColumn("passes", passes)
        .withColumn("budget", (F.col("passes") - F.floor("passes")) * F.col("of_source"))
        .select(
            src, F.col(block).alias("of_block"), F.floor("passes").cast("int").alias(whole),
            ((F.col("budget") - F.coalesce(before, F.lit(0))) / F.col("tokens")).alias(part),
        )
    )
    plan = stage(plan, "mixing", "plan")
    drawn = rows.join(plan, F.col(source).eqNullSafe(F.col(src)) & (F.col(block) == F.col("of_block")))
    times = F.col(whole) + F.when(F.col(draw) < F.col(part), 1).otherwise(0)
    return (
        drawn.drop(*(c for c in (epoch, order) if c in documents.columns))
        .select("*", F.explode(F.when(times > 0, F.sequence(F.lit(1), times))).alias(epoch))
        .withColumn(order, F.xxhash64(F.lit(seed), F.col(epoch).cast("long"), src, block))
        .drop(block, draw, src, whole, part, "of_block")
    )
