"""From raw documents to token files: the stages of a training corpus.

Each stage takes the session, the documents that the stage before it kept and
the folder of the tables, and returns a DataFrame. ``run`` writes each stage's
result to the shared folder and hands the next stage what it wrote, so a lost
executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm.decontaminate import drop_contaminated
from ledgermatch.llm.mixing import mix_sources
from ledgermatch.llm.ngram_join import keep_one_of_each
from ledgermatch.llm.quality_rules import apply_quality_rules
from ledgermatch.llm.queries import token_report
from ledgermatch.llm.text import fresh
from ledgermatch.session import new_run_dir
from ledgermatch.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    (verdict,) = fresh(docs, "_verdict")
    rated = apply_quality_rules(docs, read_table(spark, sf_dir, "labels"), out=verdict)
    return rated.where(F.col(verdict)["kept"]).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of similar ones."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats documents of small sources; every document stays at least once."""
    epoch, order = fresh(docs, "_epoch", "_order")
    return mix_sources(docs, epoch=epoch, order=order).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the token files and reports each document's place in them."""
    return token_report(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mixing", source_mixing),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage_{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
