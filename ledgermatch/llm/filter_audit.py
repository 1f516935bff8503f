"""What each of several filters removes, alone and in every order of applying them.

Whether a text is a copy depends on all other files, so files can't be judged one by
one. They are read as a stream of micro-batches. A keyed state remembers the
smallest id of every text seen so far. When a later file brings a smaller one,
the document that was the first of its text until then becomes a copy, and its
earlier count is taken back. The counts are therefore right after every batch.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgermatch.llm.text import computed_once, text_or_empty, words
from ledgermatch.session import broadcast_if_small, new_run_dir
from ledgermatch.streaming.landing import run_to_end, state_partitions

#: The filter that removes copies. The others are in ``failures``.
COPIES = "E"
FILTERS = "ABCDE"
#: Texts that share one entry of the state. An entry per text would cost far more than the work on it.
TEXTS_PER_ENTRY = 4096

_GROUP = ["part", "fails", "good", "toxic"]
_TEXT = ["hash_1", "hash_2", *_GROUP]
_SEEN = "hash_1 long, hash_2 long, part string, fails string, good boolean, toxic boolean, doc_id long, n_first long, n long"
_CHANGES = "part string, fails string, good boolean, toxic boolean, n long, n_first long"


def failures(text: Column, tokens: Column) -> Column:
    """The letters of the filters that a text fails by itself.

    A: under 100 words. B: distinct words are under 80% of all. C: capitals A-Z are over
    10% of the characters. D: holds any of ``#$%&*|``.
    """
    n_words = F.size(tokens)
    capitals = F.char_length(text) - F.char_length(F.translate(text, string.ascii_uppercase, ""))
    failed = {
        "A": n_words < 100,
        "B": 100 * F.size(F.array_distinct(tokens)) < 80 * n_words,
        "C": 100 * capitals > 10 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }
    return F.concat(*(F.when(fails, letter).otherwise("") for letter, fails in failed.items()))


def _sum_up(rows: pd.DataFrame) -> pd.DataFrame:
    """One row per text and group: its smallest id, how many rows have that id, and how many there are."""
    first = rows["doc_id"] == rows.groupby(_TEXT)["doc_id"].transform("min")
    rows = rows.assign(n_first=rows["n_first"].where(first, 0))
    return rows.groupby(_TEXT, as_index=False).agg({"doc_id": "min", "n_first": "sum", "n": "sum"})


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Copies of one text in a batch become one row, so that a text which fills the table stays cheap.
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_pandas(_sum_up(batch.to_pandas()), schema=batch.schema, preserve_index=False)


def _follow(_: tuple, seen: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Updates the first documents of the texts in one entry; gives the changes of the counts."""
    new = pd.concat(list(seen))
    old = new.iloc[:0]
    if state.exists:
        with pa.ipc.open_stream(state.get[0]) as reader:
            old = reader.read_pandas().assign(n=0)
    both = _sum_up(pd.concat([old, new])[[*_TEXT, "doc_id", "n_first", "n"]])
    firsts = both[both["doc_id"] == both.groupby(["hash_1", "hash_2"])["doc_id"].transform("min")]
    table = pa.Table.from_pandas(firsts.drop(columns="n"), preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    state.update((sink.getvalue().to_pybytes(),))
    changes = pd.concat([
        new[[*_GROUP, "n"]].assign(n_first=0),
        firsts[[*_GROUP, "n_first"]].assign(n=0),
        old[_GROUP].assign(n=0, n_first=-old["n_first"]),
    ])
    yield changes.groupby(_GROUP, as_index=False)[["n", "n_first"]].sum()


def count_failures(
    spark: SparkSession, source: str, labels: DataFrame, files_per_batch: int | None = None, folder: str | None = None
) -> DataFrame:
    """How many documents fail which filters: ``part``, ``fails`` (letters), ``good``, ``toxic``, ``n``.

    ``source`` is a path or glob of Parquet files of documents. A micro-batch takes
    ``files_per_batch`` files, by default four per core of the cluster. Given the
    same ``folder`` again, the count goes on with the files that are new since.
    """
    documents = spark.read.parquet(source)
    folder = folder or new_run_dir(spark, "filter_audit")
    # Fixed when a count begins, since it decides where a text's state lies.
    entries = max(spark.sparkContext.defaultParallelism, documents.count() // TEXTS_PER_ENTRY)
    spark.range(1).select(F.lit(entries).cast("long").alias("entries")).write.mode("ignore").parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries").first()["entries"]

    files = files_per_batch or 4 * spark.sparkContext.defaultParallelism
    stream = spark.readStream.schema(documents.schema).option("maxFilesPerTrigger", files).parquet(source)
    text = stream.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)).alias("doc_id"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), text_or_empty().alias("text"),
    )
    judged = text.select("*", computed_once(words(F.col("text")), "tokens")).select(
        "doc_id", "part", failures(F.col("text"), F.col("tokens")).alias("fails"),
        F.xxhash64("text").alias("hash_1"), F.xxhash64(F.lit(1), "text").alias("hash_2"),
    )
    known = broadcast_if_small(labels.where("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    ))
    one, never = F.lit(1).cast("long"), F.lit(False)
    seen = judged.join(known, "doc_id", "left").select(
        "hash_1", "hash_2", "part", "fails",
        F.coalesce("good", never).alias("good"), F.coalesce("toxic", never).alias("toxic"),
        "doc_id", one.alias("n_first"), one.alias("n"),
    )
    by_entry = seen.mapInArrow(_combine, _SEEN).withColumn("entry", F.pmod("hash_1", F.lit(entries))).groupBy("entry")
    changes = by_entry.applyInPandasWithState(
        _follow, _CHANGES, "texts binary", "append", GroupStateTimeout.NoTimeout
    )

    def write(batch: DataFrame, number: int) -> None:
        # A batch that runs again replaces its own folder.
        summed = batch.groupBy(*_GROUP).agg(F.sum("n").alias("n"), F.sum("n_first").alias("n_first"))
        summed.write.mode("overwrite").parquet(f"{folder}/changes/batch={number}")

    with state_partitions(spark, None):
        query = (
            changes.writeStream.foreachBatch(write).option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(availableNow=True).start()
        )
    run_to_end(query)
    total = spark.read.schema(_CHANGES).parquet(f"{folder}/changes").groupBy(*_GROUP).agg(
        F.sum("n").alias("n"), F.sum("n_first").alias("n_first")
    )
    outcomes = F.array(
        F.struct("fails", F.col("n_first").alias("n")),
        F.struct(F.concat("fails", F.lit(COPIES)).alias("fails"), (F.col("n") - F.col("n_first")).alias("n")),
    )
    return total.select("part", "good", "toxic", F.inline(outcomes)).where("n > 0")


def audit_orders(counts: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter removes at its step, for every order of ``filters``.

    ``counts`` is a result of ``count_failures``: a few rows per part, whatever the number of documents.
    """
    orders = ["".join(order) for order in permutations(filters)]
    steps = counts.select("*", F.explode(F.lit(orders)).alias("filter_order")).select(
        "*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step")
    )
    fails, letter = F.col("fails"), F.expr("substring(filter_order, step, 1)")
    gone = F.expr("translate(fails, substring(filter_order, 1, step - 1), '')") != fails
    hit = F.contains(fails, letter)
    total = lambda condition, n=F.col("n"): F.sum(F.when(condition, n).otherwise(0)).cast("long")
    removed = hit & ~gone
    # Of the filters that a document fails, each comes first in an equal share of all orders.
    share = F.col("n") * len(orders) / F.greatest(F.char_length(fails), F.lit(1))
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~hit & ~gone).alias("kept"), total(removed).alias("removed"), total(hit & gone).alias("redundant"),
        total(fails == letter).alias("unique_fails"), total(removed & F.col("good")).alias("good_lost"),
        total(removed & F.col("toxic")).alias("toxic_lost"), total(hit, share.cast("long")).alias("shapley"),
    )


def audit_filters(
    spark: SparkSession, source: str, labels: DataFrame, files_per_batch: int | None = None, folder: str | None = None
) -> DataFrame:
    """For each part (language), order of the filters and step: the documents ``kept`` after it, those
    ``removed`` there, and what that costs.

    ``redundant`` documents fail the step's filter but went earlier; ``unique_fails``
    fail no other; ``good_lost`` and ``toxic_lost`` are removed ones that ``labels``
    calls good or toxic; ``shapley`` adds up what the filter removes over all orders.
    Besides the filters of ``failures``, E removes texts that a smaller id also has.

    Null texts are empty, and a null language is the empty part. Rows without an id
    count as if theirs were the largest. Rows that repeat an id and text aren't
    copies of each other. Labels of one id are merged: one good or toxic mark is
    enough. Other columns are ignored. An empty table gives no rows.
    """
    return audit_orders(count_failures(spark, source, labels, files_per_batch, folder))
