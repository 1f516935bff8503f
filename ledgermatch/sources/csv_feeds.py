"""Feeds delivered as CSV files under their display headings.

Columns are found by heading, file by file, so their order doesn't matter
(``read_gl``, ``read_swift``, ``read_mapping``), or taken by position with the
heading skipped unread (``read_text``). Every value is text as delivered: an
unquoted empty field is null and a quoted one empty text. Amounts come in three modes:

* ``text`` - left as text;
* ``lenient`` - also read as a number, null where unreadable (the line stays);
* ``strict`` - as ``lenient``, but an unreadable amount fails the job.

Columns are renamed to the internal names used by every job. A line number and
landing time that a file doesn't carry are taken from the line's place in the
file (in scan order) and the file's modification time, so CSV landings feed the
same jobs as the landed tables.

Values may hold line breaks, so a file is read by one task. Files without them
can be split: pass ``multi_line=False``.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgermatch.functions import AMOUNT_TYPE, amount_is_bad, parse_amount
from ledgermatch.operators.numbering import number_within_groups

# Display headings of the ledger feed, in file order, with internal names.
GL_HEADINGS = (
    ("Nostro/Vostro/ Sett Entity ID", "entity_id"),
    ("Nostro/Vostro/ Sett Entity Cur", "entity_currency"),
    ("Val/Settle Date", "val_settle_date"),
    ("ExternalTxNum", "external_tx_num"),
    ("MAPS_TRDVERIFY-IMPORT", "maps_trdverify_import"),
    ("Trade Remarks 1", "trade_remarks_1"),
    ("Cash Amt", "cash_amt"),
    ("Trans Num", "trans_num"),
    ("FEED_FILE_NAME", "feed_file_name"),
)

# Display headings of the statement feed, in file order, with internal names.
SWIFT_HEADINGS = (
    ("Value Date", "value_date"),
    ("Entry Date", "entry_date"),
    ("Amount", "amount"),
    ("Transaction Id", "transaction_id"),
    ("Transation Reference", "transation_reference"),
    ("Institution Reference", "institution_reference"),
    ("Custumer Reference", "custumer_reference"),
    ("Description", "description"),
    ("Opening Balance", "opening_balance"),
    ("Opening Balance Date", "opening_balance_date"),
    ("Opening Balance Currency", "opening_balance_currency"),
    ("Intermidiate start Balance", "intermidiate_start_balance"),
    ("intermidiate Balance Date", "intermidiate_balance_date"),
    ("intermidiate Balance Currency", "intermidiate_balance_currency"),
    ("intermidiate End Balance", "intermidiate_end_balance"),
    ("intermidiate End Date", "intermidiate_end_date"),
    ("intermidiate End Currency", "intermidiate_end_currency"),
    ("Closing Balance", "closing_balance"),
    ("Closing Balance Date", "closing_balance_date"),
    ("Closing Balance Currency", "closing_balance_currency"),
    ("Nostro Account", "nostro_account"),
    ("Bank Transaction Reference", "bank_transaction_reference"),
    ("Information", "information"),
    ("FEED_FILE_NAME", "feed_file_name"),
    ("Currency Dr/Cr", "currency_dr_cr"),
)

# Display headings of the account mapping, in file order, with internal names.
MAPPING_HEADINGS = (
    ("Account Name", "account_name"),
    ("Account Currency", "account_currency"),
    ("Account_Number", "account_number"),
    ("Swift Code", "swift_code"),
    ("Sierra Account Numbers", "sierra_account_numbers"),
    ("Country", "country"),
    ("ReconName", "recon_name"),
    ("Reconid", "reconid"),
    ("ReconProcess", "recon_process"),
    ("Source", "source"),
    ("ClosingBalance", "closing_balance"),
    ("Account Name Curr", "account_name_curr"),
    ("Acc_Num", "acc_num"),
)

# What a landed line carries besides its feed's columns.
LANDING_COLUMNS = ("line_no", "loaded_at")

# A quoted empty field is an empty string and an unquoted one is null; the
# null marker is set to a character that never occurs so "" stays text.
READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": "\u0000",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _text_schema(headings: Sequence[tuple[str, str]]) -> StructType:
    return StructType([StructField(internal, StringType()) for _, internal in headings])


def _reader(spark: SparkSession, multi_line: bool, fail_fast: bool):
    mode = "FAILFAST" if fail_fast else "PERMISSIVE"
    return spark.read.options(**READ_OPTIONS, multiLine=multi_line, mode=mode)


def read_text(
    spark: SparkSession, path: str, headings: Sequence[tuple[str, str]], fail_fast: bool = True, multi_line: bool = True
) -> DataFrame:
    """All columns as text, by position under the internal names."""
    return _reader(spark, multi_line, fail_fast).schema(_text_schema(headings)).csv(path)


def _first_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for path in batch.column(0).to_pylist():
            fs, name = pyarrow.fs.FileSystem.from_uri(re.sub("^file:/(?!/)", "file:///", path))
            with fs.open_input_stream(name) as file:
                found.append(next(csv.reader(io.TextIOWrapper(file, "utf-8-sig", newline="")), None))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.string()))], names=["path", "names"])


def files_by_heading(spark: SparkSession, path: str) -> list[tuple[list[str], list[str]]]:
    """The files under ``path``, grouped by their heading rows. Only the start of each file is read."""
    files = spark.read.format("binaryFile").load(path).select("path")
    firsts = files.mapInArrow(_first_records, "path string, names array<string>").dropna()
    return [(r["names"], r["paths"]) for r in firsts.groupBy("names").agg(F.collect_list("path").alias("paths")).collect()]


def read_by_heading(
    spark: SparkSession, path: str, headings: Sequence[tuple[str, str]], fail_fast: bool = True, multi_line: bool = True
) -> DataFrame:
    """The columns named in ``headings`` as text, whatever their place in each file.

    A column may stand under its display heading or its internal name. Other
    columns are left out, except ``line_no`` and ``loaded_at``. A file that lacks
    a column fails the read. The scan's ``_metadata`` comes along.
    """
    names = {**{internal: internal for _, internal in headings}, **dict(headings)}
    internal_names = [internal for _, internal in headings]
    parts = []
    for found, files in files_by_heading(spark, path):
        places = {names.get(name, name): i for i, name in reversed(list(enumerate(found)))}
        missing = [heading for heading, internal in headings if internal not in places]
        if missing:
            raise ValueError(f"{files[0]} has no column {', '.join(missing)}")
        schema = StructType([StructField(f"_{i}", StringType()) for i in range(len(found))])
        landing = [F.col(f"_{places[c]}").alias(c) for c in LANDING_COLUMNS if c in places]
        parts.append(_reader(spark, multi_line, fail_fast).schema(schema).csv(files).select(
            *(F.col(f"_{places[c]}").alias(c) for c in internal_names), *landing, F.col("_metadata").alias("_file"),
        ))
    if not parts:
        return spark.createDataFrame([], _text_schema(headings)).withColumn("_file", F.lit(None))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def check_well_formed(df: DataFrame) -> DataFrame:
    """Fail if any line of a fail-fast text read is malformed, and return ``df``.

    A fail-fast read reports a malformed line only when a query reads it;
    this validates a load up front with one pass that parses every column
    and keeps nothing.
    """
    df.select(*[F.col(c) for c in df.columns]).write.format("noop").mode("overwrite").save()
    return df


def with_landing_columns(df: DataFrame) -> DataFrame:
    """``line_no`` and ``loaded_at`` as the files carry them, else the 1-based position
    in the file (scan order) and the file's modification time."""
    if set(LANDING_COLUMNS) <= set(df.columns):
        return df.withColumns({"line_no": F.col("line_no").cast("bigint"), "loaded_at": F.col("loaded_at").cast("timestamp")}).drop("_file")
    scanned = df.drop(*LANDING_COLUMNS).select(
        "*",
        F.col("_file.file_path").alias("_path"),
        F.col("_file.file_block_start").alias("_block"),
        F.col("_file.file_modification_time").alias("loaded_at"),
        F.monotonically_increasing_id().alias("_seq"),
    ).drop("_file")
    numbered = number_within_groups(scanned, "_path", [F.col("_block"), F.col("_seq")], out="line_no")
    return numbered.drop("_path", "_block", "_seq").withColumn("line_no", F.col("line_no").cast("bigint"))


def read_gl(spark: SparkSession, path: str, mode: str = "text", multi_line: bool = True) -> DataFrame:
    """Ledger feed files in the landed-table shape. ``mode``: text, lenient or strict."""
    df = with_landing_columns(read_by_heading(spark, path, GL_HEADINGS, multi_line=multi_line))
    return _typed(df, "cash_amt", mode)


def read_swift(spark: SparkSession, path: str, mode: str = "text", multi_line: bool = True) -> DataFrame:
    """Statement feed files in the landed-table shape. Lines with too few or too many fields are kept."""
    df = with_landing_columns(read_by_heading(spark, path, SWIFT_HEADINGS, fail_fast=False, multi_line=multi_line))
    return _typed(df, "amount", mode)


def read_mapping(spark: SparkSession, path: str) -> DataFrame:
    return read_by_heading(spark, path, MAPPING_HEADINGS).select([internal for _, internal in MAPPING_HEADINGS])


def _typed(df: DataFrame, amount_col: str, mode: str) -> DataFrame:
    if mode == "text":
        return df
    if mode == "lenient":
        return df.withColumn("amount_value", parse_amount(F.col(amount_col)))
    if mode == "strict":
        # An unreadable amount raises when the job runs.
        checked = F.when(
            amount_is_bad(F.col(amount_col)),
            F.raise_error(F.concat(F.lit("unreadable amount: "), F.col(amount_col))),
        ).otherwise(parse_amount(F.col(amount_col)))
        return df.withColumn("amount_value", checked.cast(AMOUNT_TYPE))
    raise ValueError(f"unknown mode {mode!r}")


def to_display(df: DataFrame, headings: Sequence[tuple[str, str]]) -> DataFrame:
    """The internal columns under their display headings, in file order."""
    return df.select(*[F.col(internal).alias(display) for display, internal in headings])
