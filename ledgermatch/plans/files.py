"""Jobs over the files that a bank delivers: matching them, and loading them as they are."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch import SIDE_GL
from ledgermatch.operators import prepare
from ledgermatch.operators.cascade import label_cascade
from ledgermatch.sources import csv_feeds, sinks

MATCHED_SCHEMA = (
    "feed_file_name string, line_no bigint, account_number string, account_currency string, reference_1 string, "
    "reference_2 string, narrative string, dr_cr string, dc_amount decimal(22,4), matching_rule string, side string"
)


def match_csv_files(spark: SparkSession, gl_path: str, swift_path: str, mapping_path: str, out_dir: str) -> DataFrame:
    """Match delivered CSV files with the rule cascade; returns the rows as written.

    Columns are found by heading. The labelled rows go to ``<out_dir>/labelled``, one
    CSV output per side, and ledger lines with an unreadable amount to
    ``<out_dir>/quarantine``.
    """
    amap = csv_feeds.read_mapping(spark, mapping_path)
    gl = prepare.cascade_gl(csv_feeds.read_gl(spark, gl_path).withColumnRenamed("trade_remarks_1", "narrative"), amap)
    swift = prepare.cascade_swift(csv_feeds.read_swift(spark, swift_path).withColumnRenamed("information", "narrative"), amap)
    labelled = label_cascade(gl.rows, swift, carry=("account_number", "account_currency", "narrative", "dr_cr", "dc_amount"))
    by_side = lambda gl_column, swift_column: F.when(F.col("side") == SIDE_GL, F.col(gl_column)).otherwise(F.col(swift_column))
    shown = labelled.select(
        "feed_file_name", "line_no", "account_number", "account_currency",
        by_side("trans_num", "transation_reference").alias("reference_1"),
        by_side("external_tx_num", "institution_reference").alias("reference_2"),
        "narrative", "dr_cr", "dc_amount", "matching_rule", "side",
    )
    sinks.write_by_side(shown, f"{out_dir}/labelled", "csv")
    sinks.write_csv(gl.quarantine, f"{out_dir}/quarantine")
    return sinks.read_csv_by_side(spark, f"{out_dir}/labelled", MATCHED_SCHEMA).select("side", *shown.columns[:-1])


#: The all-text tables of the strict matcher and the columns of their files, in file order.
TEXT_TABLES = {
    "nostro_gl_raw": csv_feeds.GL_HEADINGS,
    "nostro_swift_raw": csv_feeds.SWIFT_HEADINGS,
    "nostro_mapping_raw": csv_feeds.MAPPING_HEADINGS,
}


def load_csv_files_as_text(spark: SparkSession, gl_path: str, swift_path: str, mapping_path: str, out_dir: str) -> DataFrame:
    """Load the three feeds by position into all-text tables; returns their records.

    Headings are skipped unread. ``out_dir`` is a new folder for the tables' data. A
    record with too few or too many fields fails the load, and the tables
    change only once all three files are written, so they always belong together.
    """
    for (name, headings), path in zip(TEXT_TABLES.items(), (gl_path, swift_path, mapping_path)):
        # Writing every column makes the reader check every record's number of fields.
        csv_feeds.read_text(spark, path, headings).write.parquet(f"{out_dir}/{name}")
    for name in TEXT_TABLES:
        sinks.point_table(spark, name, f"{out_dir}/{name}")
    records = lambda name: spark.table(name).select(F.lit(name).alias("table_name"), F.array("*").alias("fields"))
    return reduce(DataFrame.unionByName, map(records, TEXT_TABLES))
