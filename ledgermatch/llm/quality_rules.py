"""Quality rules whose cutoffs come with a guarantee against rejecting good documents.

A rule rejects a document when a measured share (symbols among its characters,
repeated words, capitals, repeated lines) lies above a cutoff. Cutoffs are
chosen per stratum (by default the language) on documents labelled good, which
serve as a holdout. Level 1 holds lenient cutoffs for all rules and every
further level stricter ones, so the rejected sets are nested. The levels are
tested in that order: level k passes if an exact binomial test refutes "more
than ``max_false_rejection`` of the stratum's good documents are rejected".
Testing stops at the first level that doesn't pass, so the levels of a stratum
need no correction among themselves; over the strata the error probability is
split evenly (Bonferroni). With probability ``1 - error`` the bound then holds
in every stratum at once. A stratum with too few labelled documents to pass
even level 1 rejects nothing by these rules.

All of it is DataFrame expressions. Texts are never shuffled: the learning pass
moves only ids and measures, and the chosen cutoffs are one row per stratum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.text import SPACES, computed_once, fresh, text_or_empty, words
from ledgermatch.session import stage

#: Cutoffs by rule, from the most lenient level to the strictest.
LEVELS = {
    "symbol_share": (0.50, 0.30, 0.20, 0.10, 0.08, 0.06, 0.04, 0.03, 0.02, 0.01),
    "repeat_share": (0.50, 0.45, 0.40, 0.36, 0.33, 0.30, 0.28, 0.26, 0.24, 0.22),
    "capital_share": (0.90, 0.80, 0.70, 0.60, 0.50, 0.45, 0.40, 0.35, 0.30, 0.25),
    "dup_line_share": (0.95, 0.90, 0.85, 0.80, 0.75, 0.70, 0.65, 0.60, 0.55, 0.50),
}
N_LEVELS = 10
MIN_WORDS = 50
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def with_measures(documents: DataFrame, out: str) -> DataFrame:
    """Adds a struct column ``out`` with ``COUNTS`` (long), the shares named in ``LEVELS``
    and ``base_failed``.

    ``n_repeat_words`` counts the words that lie in a window of three words
    found at least twice in the text. Windows are compared by 64-bit hash
    within one document. A null or empty text has no words and no lines.
    """
    text, w, grams, ordered, places, counts = fresh(
        documents, "_text", "_words", "_grams", "_ordered", "_places", "_counts"
    )
    df = documents.withColumn(text, text_or_empty()).withColumn(w, words(F.col(text)))
    df = df.withColumn(
        grams,
        F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
            lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)),
        ),
    )
    # Only texts in which some window repeats pay for the sort.
    repeats = F.size(F.array_distinct(grams)) < F.size(grams)
    df = df.withColumn(
        ordered,
        F.when(repeats, F.sort_array(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))),
    )

    def has_twin(x: Column, i: Column) -> Column:
        before, after = F.get(ordered, i - 1)["h"], F.get(ordered, i + 1)["h"]
        return F.coalesce(x["h"] == before, F.lit(False)) | F.coalesce(x["h"] == after, F.lit(False))

    df = df.withColumn(places, F.sort_array(F.transform(F.filter(ordered, has_twin), lambda x: x["i"])))
    # A window covers three words, less those that the next repeated window covers too.
    covered = F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3))))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    df = df.select("*", computed_once(
        F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            (F.char_length(text) - F.char_length(F.regexp_replace(text, r"[#*$%&|<>]+", "")))
            .cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            F.coalesce(F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0))
            .cast("long").alias("n_repeat_words"),
            F.char_length(F.regexp_replace(text, r"[^\p{Lu}]+", "")).alias("capitals"),
            F.size(lines).alias("n_lines"),
        ),
        counts,
    ))
    c = F.col(counts)
    share = lambda part, whole: F.coalesce(c[part] / F.nullif(c[whole], F.lit(0)), F.lit(0.0))
    measures = F.struct(
        *(c[name].alias(name) for name in COUNTS),
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"),
        share("capitals", "word_chars").alias("capital_share"),
        share("n_dup_lines", "n_lines").alias("dup_line_share"),
        ((c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > 50 * c["n_words"])).alias("base_failed"),
    )
    return df.withColumn(out, measures).drop(text, w, grams, ordered, places, counts)


def rejecting_level(measures: Column) -> Column:
    """The first level whose cutoffs reject the document; ``N_LEVELS + 1`` if none does."""
    level = F.lit(N_LEVELS + 1)
    for k in range(N_LEVELS, 0, -1):
        over = F.lit(False)
        for rule, cutoffs in LEVELS.items():
            over = over | (measures[rule] > cutoffs[k - 1])
        level = F.when(over, k).otherwise(level)
    return level


def ln_gamma(x: Column) -> Column:
    """Natural logarithm of the gamma function for x >= 1, by Stirling's series from x + 8 on."""
    z = x + 8.0
    series = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    shift = sum((F.ln(x + float(i)) for i in range(8)), F.lit(0.0))
    return (z - 0.5) * F.ln(z) - z + 0.9189385332046727 + series - shift


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Probability of at most ``k`` successes in ``n`` draws of probability ``p``.

    Sums the terms from k downwards. Below the mean each is smaller than the
    one before, and past some tens of standard deviations they no longer change
    a double. From the mean upwards the tail is at least about one half, and 1
    is returned.
    """
    k, n = k.cast("double"), n.cast("double")
    first = F.exp(
        ln_gamma(n + 1) - ln_gamma(k + 1) - ln_gamma(n - k + 1) + k * F.ln(F.lit(p)) + (n - k) * F.ln(F.lit(1 - p))
    )
    steps = F.sequence(F.lit(0), F.least(k, 40 * F.sqrt(n) + 60).cast("int"))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] * (k - i) * (1 - p) / ((n - k + i + 1) * p)
        return F.struct(term.alias("term"), (acc["total"] + acc["term"]).alias("total"))

    start = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total"))
    return F.when(k >= n * p, 1.0).otherwise(first * F.aggregate(steps, start, add, lambda acc: acc["total"]))


def learn_levels(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    error: float = 0.05,
) -> DataFrame:
    """The strictest level that is safe in each stratum: ``stratum``, ``n_good``, ``level``.

    Learns from documents that ``labels`` marks ``quality = 1`` and that pass
    the fixed base rules. Null strata form one stratum. Level 0 rejects nothing.
    """
    (m,) = fresh(documents, "_measures")
    good = labels.where(F.col("quality") == 1).select("doc_id").distinct()
    measured = with_measures(documents.select("doc_id", "text", F.col(stratum).alias("stratum")), m)
    held = (
        measured.where(~F.col(m)["base_failed"])
        .select("doc_id", "stratum", rejecting_level(F.col(m)).alias("rejected_at"))
        .join(good, "doc_id")
    )
    rejected = [F.count_if(F.col("rejected_at") <= k).alias(f"k{k}") for k in range(1, N_LEVELS + 1)]
    counts = stage(held.groupBy("stratum").agg(F.count(F.lit(1)).alias("n_good"), *rejected), "quality_rules", "holdout")
    allowed = error / max(counts.count(), 1)
    tests = counts.select(
        "stratum",
        "n_good",
        F.explode(F.array(*(F.struct(F.lit(k).alias("k"), F.col(f"k{k}").alias("rejected")) for k in range(1, N_LEVELS + 1)))).alias("t"),
    )
    failed = binomial_tail(F.col("t.rejected"), F.col("n_good"), max_false_rejection) > allowed
    first_failed = F.coalesce(F.min(F.when(failed, F.col("t.k"))), F.lit(N_LEVELS + 1))
    return tests.groupBy("stratum", "n_good").agg((first_failed - 1).alias("level"))


def apply_quality_rules(
    documents: DataFrame, labels: DataFrame, stratum: str = "lang", out: str = "quality_rules", **options: float
) -> DataFrame:
    """``documents`` with a struct column ``out``: the measures, ``level`` (the stratum's
    safe level), ``rejected_at`` and ``kept``.

    ``kept`` is false for documents that fail the base rules (under 50 words, or
    more than half of the words repeated) or their stratum's cutoffs. Rows are
    judged one by one, so repeated rows and null ids need no care. An input
    column that is called ``out`` is replaced.
    """
    levels = stage(learn_levels(documents, labels, stratum, **options), "quality_rules", "levels")
    m, s, level = fresh(documents, "_measures", "_stratum", "_level")
    levels = levels.select(F.col("stratum").alias(s), F.col("level").alias(level))
    judged = with_measures(documents, m).join(levels, F.col(stratum).eqNullSafe(F.col(s)), "left")
    at, safe = rejecting_level(F.col(m)), F.coalesce(level, F.lit(0))
    verdict = F.struct(
        f"{m}.*", safe.alias("level"), at.alias("rejected_at"), (~F.col(m)["base_failed"] & (at > safe)).alias("kept")
    )
    return judged.withColumn(out, verdict).drop(m, s, level)
