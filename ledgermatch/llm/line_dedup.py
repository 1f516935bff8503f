"""Removing lines that many documents share, such as banners and footers.

Two lines are the same if they agree after white space at both ends is cut and
A-Z is lower-cased. Lines are exploded as 128-bit hashes and counted with
map-side partial aggregates, so a line that a third of all documents carry costs
one partial row per task. The repeated ones are written out and joined back to
the (document, position) rows; Spark broadcasts them if they are small and
splits the frequent ones otherwise. Positions then return to their documents,
whose texts are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.text import SPACES, ascii_lower, fresh, same_row, text_or_empty
from ledgermatch.session import stage


def drop_shared_lines(
    documents: DataFrame,
    min_docs: int = 3,
    min_chars: int = 20,
    n_lines: str = "n_lines",
    n_dropped: str = "n_dropped",
) -> DataFrame:
    """``documents`` with shared lines cut from ``text``, and ``n_lines`` and ``n_dropped`` (long).

    A line of at least ``min_chars`` code points that occurs in at least
    ``min_docs`` documents stays only in the document with the largest
    ``doc_id`` among them. Each row counts as a document of its own, also if
    its id repeats. If all documents with a line lack an id, the line stays.
    A null or empty text is one empty line and comes back as the empty text.
    Input columns called as the two counts are replaced.
    """
    a, b, hashes, dropped = fresh(documents, "_row_a", "_row_b", "_hashes", "_dropped")
    keys = F.split(ascii_lower(text_or_empty()), "\n")

    def hashed(line):
        key = F.btrim(line, F.lit(SPACES))
        long_enough = F.char_length(key) >= min_chars
        return F.when(long_enough, F.struct(F.xxhash64(key).alias("h"), F.xxhash64(F.lit(1), key).alias("g")))

    lines = documents.select(
        "doc_id", *(h.alias(n) for h, n in zip(same_row(), (a, b))), F.transform(keys, hashed).alias(hashes)
    )
    found = lines.select("doc_id", F.explode(F.array_distinct(hashes)).alias("line")).where("line IS NOT NULL")
    shared = stage(
        found.groupBy("line.h", "line.g")
        .agg(F.count(F.lit(1)).alias("docs"), F.max("doc_id").alias("keeper"))
        .where((F.col("docs") >= min_docs) & F.col("keeper").isNotNull())
        .drop("docs"),
        "line_dedup",
        "shared",
    )
    places = (
        lines.select("doc_id", a, b, F.posexplode(hashes).alias("at", "line"))
        .where("line IS NOT NULL")
        .select("doc_id", a, b, "at", "line.h", "line.g")
        .join(shared, ["h", "g"])
        .where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy(a, b)
        .agg(F.collect_set("at").alias(dropped))
    )
    rows = documents.withColumns(dict(zip((a, b), same_row())))
    text_lines = F.split(text_or_empty(), "\n")
    gone = F.coalesce(F.col(dropped), F.array().cast("array<int>"))
    kept = F.array_except(F.sequence(F.lit(0), F.size(text_lines) - 1), gone)
    (parts,) = fresh(documents, "_parts")
    return (
        rows.join(places, [a, b], "left")
        .withColumn(parts, text_lines)
        .withColumns({n_lines: F.size(parts).cast("long"), n_dropped: F.size(gone).cast("long")})
        .withColumn("text", F.when(F.size(gone) == 0, text_or_empty()).otherwise(
            F.array_join(F.transform(kept, lambda i: F.get(parts, i)), "\n")))
        .drop(a, b, parts, dropped)
    )
