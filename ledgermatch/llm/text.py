"""Column expressions shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The characters that separate words: space, tab, line feed, vertical tab, form feed, return.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """The words of a text: its longest runs of characters other than ``SPACES``."""
    return F.array_remove(F.split(text, SPACE_RUN), "")


def ascii_lower(text: Column) -> Column:
    """A-Z lower-cased, every other letter as it is.

    ``lower`` also changes letters such as É, so it serves only pure ASCII texts.
    """
    pure = F.octet_length(text) == F.char_length(text)
    return F.when(pure, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def fresh(df: DataFrame, *names: str) -> list[str]:
    """Column names like ``names`` that ``df`` doesn't have yet."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = f"{name}_"
        taken.add(name.lower())
        out.append(name)
    return out


def computed_once(value: Column, name: str) -> Column:
    """``value`` as a column that Spark doesn't copy into the filters and columns built on it.

    Spark moves a filter below a projection by copying the expressions it
    uses. For costly array functions that means computing them again for every
    use; it never does so across ``explode``.
    """
    return F.explode(F.array(value)).alias(name)


def bucket_of(doc_id: str, buckets: int) -> Column:
    """A stable split of documents: crc32 of the id as text, modulo ``buckets`` (null id: 0)."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % buckets


def same_row() -> list[Column]:
    """Two hashes that tell rows apart by id and text, also where the id is null or repeated."""
    return [F.xxhash64("doc_id", "text"), F.xxhash64("text", "doc_id", F.lit(1))]
