"""Token ids in flat binary files, with a minimal perfect hash index over document keys.

Layout of a store (a folder on storage that all executors share):

* ``ids/*``: nothing but token ids, as little-endian unsigned integers, of the
  documents in ascending ``doc_id`` order. An id takes 16 bits where the
  vocabulary allows, else 32. Executors write these files with
  names of their own per attempt, so a task that runs again never touches the
  files of another; only files that the tables below name count.
* ``entries``: one row per document: its key, file, place in the file and length.
* ``shards``: one row per file, with the number of ids in all files before it.
* ``index``: one row per bucket of about 4,000 keys. It holds a minimal perfect
  hash of the bucket's keys (cascaded bit arrays: a key belongs to the first
  level at which no other key shares its bit) and, in hash order, a 32-bit
  fingerprint of the key, the file, the place and the length.

A lookup hashes the key to its bucket, finds the one slot it can have, compares
the fingerprint and reads the ids from the given place: constant time per key.
"""

from __future__ import annotations

import functools
import json
import os
import re
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermatch.session import new_run_dir, qualified

KEYS_PER_BUCKET = 4096
SHARD_BYTES = 1 << 30
#: Pieces whose ids a worker remembers. Past that it starts anew, which bounds its memory.
REMEMBERED = 800_000

_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with the one space before it, or a run of spaces. A byte-level
#: vocabulary never merges tokens across these pieces.
_PIECES = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: A word of Latin letters and the ASCII punctuation after it. Tokens never merge across these either.
_WORD = re.compile("( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+)([!-/:-@\\[-`{-~]*)")


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    letters from U+0100 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + n) for n, b in enumerate(others)}


def id_bytes(tokenizer_json: str, end_id: int) -> int:
    """How many bytes an id needs: 2, or 4 for vocabularies of more than 65,536 ids."""
    from tokenizers import Tokenizer

    return 2 if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values(), 0) < 1 << 16 else 4


class Encoder(dict):
    """Texts to packed token ids of ``width`` bytes; remembers the ids of pieces."""

    def __init__(self, tokenizer_json: str, width: int) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        split = spec.get("pre_tokenizer") or {}
        self.by_piece = (
            split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
            and spec.get("normalizer") is None and spec.get("truncation") is None and spec.get("padding") is None
        )
        self.added = [token["content"] for token in spec.get("added_tokens", [])]
        self.model, self.letters = self.tokenizer.model, byte_letters()
        self.width, self.code = width, {2: "H", 4: "I"}[width]

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, f"<u{self.width}").tobytes()

    def word(self, word: str) -> bytes:
        """Ids of letters alone, which need no further splitting and so go straight to the model."""
        if word.isascii():
            spelt = word.replace(" ", self.letters[0x20])  # ASCII letters stand for themselves
        else:
            spelt = word.encode().decode("latin-1").translate(self.letters)
        tokens = self.model.tokenize(spelt)
        return struct.pack(f"<{len(tokens)}{self.code}", *[token.id for token in tokens])

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        found = _WORD.fullmatch(piece)
        if found is None:
            ids = self.whole(piece)
        elif found[2]:
            ids = self[found[1]] + self[found[2]]
        else:
            ids = self.word(piece)
        self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if not self.by_piece or any(token in text for token in self.added):
            return self.whole(text)
        return b"".join(map(self.__getitem__, _PIECES.findall(text)))


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_json: str, width: int) -> Encoder:
    return Encoder(tokenizer_json, width)


def _open(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(uri)


def _write_shards(batches: Iterator[pa.RecordBatch], folder: str, tokenizer_json: str, end_id: int, width: int):
    """Writes the partition's ids in row order; yields one row per document."""
    encoder, end = _encoder(tokenizer_json, width), end_id.to_bytes(width, "little")
    fs, root = _open(folder)
    part, seq, out, at = TaskContext.get().partitionId(), -1, None, 0
    last, copy = object(), 0
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if out is None or at >= SHARD_BYTES:
                if out is not None:
                    out.close()
                seq, at = seq + 1, 0
                name = f"{part:06d}-{seq:04d}-{uuid.uuid4().hex}.u{8 * width}"
                fs.create_dir(f"{root}/ids", recursive=True)
                out = fs.open_output_stream(f"{root}/ids/{name}")
            ids = encoder.encode(text) + end
            out.write(ids)
            copy = copy + 1 if doc_id == last else 0
            last = doc_id
            rows.append((doc_id, copy, part, seq, name, at // width, len(ids) // width))
            at += len(ids)
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), _ENTRY_TYPES)], names=_ENTRY_NAMES
            )
    if out is not None:
        out.close()


_ENTRY_NAMES = ["doc_id", "copy", "part", "seq", "file", "place", "n_tokens"]
_ENTRY_TYPES = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()]
_ENTRIES = "doc_id long, copy int, part int, seq int, file string, place long, n_tokens long"


def _slots(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
    x = a + b * np.uint64(2 * level + 1)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) % np.uint64(size)).astype(np.int64)


def build_hash(a: np.ndarray, b: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Level sizes, bits and each key's slot in 0 .. n - 1, for distinct keys given as two 64-bit hashes."""
    sizes, levels, rest = [], [], np.arange(len(a))
    place = np.zeros(len(a), np.int64)
    while len(rest):
        size = 2 * len(rest) + 1
        slot = _slots(a[rest], b[rest], len(sizes), size)
        alone = np.bincount(slot, minlength=size)[slot] == 1
        bits = np.zeros(size, bool)
        bits[slot[alone]] = True
        place[rest[alone]] = sum(sizes) + slot[alone]
        sizes.append(size)
        levels.append(bits)
        rest = rest[~alone]
    bits = np.concatenate(levels) if levels else np.zeros(0, bool)
    return sizes, bits, (np.cumsum(bits) - 1)[place] if len(a) else place


def find_slots(a: np.ndarray, b: np.ndarray, sizes: list[int], bits: np.ndarray) -> np.ndarray:
    """The slot that each key would have; -1 for keys that certainly weren't in the set."""
    found, rest, start, rank = np.full(len(a), -1), np.arange(len(a)), 0, np.cumsum(bits) - 1
    for level, size in enumerate(sizes):
        at = start + _slots(a[rest], b[rest], level, size)
        hit = bits[at]
        found[rest[hit]] = rank[at[hit]]
        rest, start = rest[~hit], start + size
    return found


_SLOT = np.dtype([("print", "<u4"), ("part", "<i4"), ("seq", "<i4"), ("place", "<i8"), ("n", "<i8")])
_INDEX = "bucket long, sizes array<long>, bits binary, slots binary"


def _index_bucket(keys):
    import pandas as pd

    a, b = keys["a"].to_numpy().view(np.uint64), keys["b"].to_numpy().view(np.uint64)
    sizes, bits, slot = build_hash(a, b)
    table = np.zeros(len(a), _SLOT)
    table["print"][slot] = (b >> np.uint64(32)).astype("<u4")
    for field, column in (("part", "part"), ("seq", "seq"), ("place", "place"), ("n", "n_tokens")):
        table[field][slot] = keys[column]
    return pd.DataFrame({
        "bucket": keys["bucket"].iloc[:1], "sizes": [sizes], "bits": [np.packbits(bits).tobytes()], "slots": [table.tobytes()]
    })


def _find_in_bucket(keys, index):
    import pandas as pd

    slot = np.full(len(keys), -1)
    table = np.zeros(1, _SLOT)
    if len(index):
        row = index.iloc[0]
        a, b = keys["a"].to_numpy().view(np.uint64), keys["b"].to_numpy().view(np.uint64)
        sizes = [int(x) for x in row["sizes"]]
        slot = find_slots(a, b, sizes, np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(sizes)).astype(bool))
        table = np.frombuffer(row["slots"], _SLOT)
        slot[table["print"][slot] != (b >> np.uint64(32)).astype("<u4")] = -1
    keys, hit = keys[slot >= 0], table[slot[slot >= 0]]
    return pd.DataFrame({
        "doc_id": keys["doc_id"].astype("Int64"), "copy": keys["copy"],
        "part": hit["part"], "seq": hit["seq"], "place": hit["place"], "n_tokens": hit["n"],
    })


def _read_ids(batches: Iterator[pa.RecordBatch], folder: str, width: int):
    fs, root = _open(folder)
    name, file = None, None
    for batch in batches:
        ids = []
        for wanted, place, n in zip(*(batch.column(c).to_pylist() for c in ("file", "place", "n_tokens"))):
            if wanted != name:
                if file is not None:
                    file.close()
                name, file = wanted, fs.open_input_file(f"{root}/ids/{wanted}")
            ids.append(np.frombuffer(file.read_at(width * n, width * place), f"<u{width}").astype("<u4").tobytes())
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "copy", "start", "n_tokens")), pa.array(ids, pa.binary())],
            names=["doc_id", "copy", "start", "n_tokens", "ids"],
        )
    if file is not None:
        file.close()


@dataclass(frozen=True)
class TokenStore:
    """A written store. ``folder`` is a URI."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def keys(self) -> DataFrame:
        """The keys of all documents: ``doc_id`` and ``copy``."""
        return self.table("entries").select("doc_id", "copy")

    def read(self, keys: DataFrame) -> DataFrame:
        """Token ids by key: ``doc_id``, ``copy``, ``start``, ``n_tokens``, ``ids``.

        ``keys`` has ``doc_id`` and, for documents whose id repeats, ``copy``
        (0 for the first). ``start`` counts the ids of all documents before
        this one; ``ids`` are packed little-endian 32-bit integers. Keys that
        the store doesn't have give no row.
        """
        index = self.table("index")
        size = self.table("size").first()
        wanted = _with_bucket(keys if "copy" in keys.columns else keys.withColumn("copy", F.lit(0)), size["buckets"])
        found = (
            wanted.select("bucket", "a", "b", "doc_id", "copy").groupBy("bucket")
            .cogroup(index.groupBy("bucket"))
            .applyInPandas(_find_in_bucket, "doc_id long, copy int, part int, seq int, place long, n_tokens long")
        )
        placed = found.join(self.table("shards"), ["part", "seq"]).select(
            "doc_id", "copy", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "file", "place"
        )
        folder, width = self.folder, size["id_bytes"]
        return placed.repartitionByRange("start").sortWithinPartitions("start").mapInArrow(
            lambda batches: _read_ids(batches, folder, width), "doc_id long, copy int, start long, n_tokens long, ids binary"
        )


def _with_bucket(keys: DataFrame, buckets: int) -> DataFrame:
    a, b = F.xxhash64("doc_id", "copy"), F.xxhash64(F.lit(1), "copy", "doc_id")
    return keys.withColumns({"a": a, "b": b}).withColumn("bucket", F.pmod("a", F.lit(buckets).cast("long")))


def write_tokens(documents: DataFrame, tokenizer_path: str, end_id: int, folder: str | None = None) -> TokenStore:
    """Encodes every whole text and writes a store, by default to a new folder under the shared one.

    Each document ends with ``end_id``; a null or empty text is that id alone.
    Rows without an id come first. Rows that share an id are all written, next
    to each other, and keyed by ``copy`` = 0, 1, ... in the order of their texts.
    An empty table gives an empty store.
    """
    spark = documents.sparkSession
    folder = qualified(spark, folder or new_run_dir(spark, "token_store"))
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    store, width = TokenStore(spark, folder), id_bytes(tokenizer_json, end_id)
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(lambda b: _write_shards(b, folder, tokenizer_json, end_id, width), _ENTRIES).write.parquet(f"{folder}/entries")

    entries = store.table("entries")
    sums = entries.groupBy("part", "seq", "file").agg(F.sum("n_tokens").alias("n_ids"), F.count(F.lit(1)).alias("n_docs"))
    # One row per file of up to a gigabyte, so this order over all of them stays small.
    earlier = Window.orderBy("part", "seq").rowsBetween(Window.unboundedPreceding, -1)
    sums.withColumn("before", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0))).write.parquet(f"{folder}/shards")

    n_docs = store.table("shards").agg(F.sum("n_docs")).first()[0] or 0
    buckets = max(1, -(-n_docs // KEYS_PER_BUCKET))
    spark.range(1).select(F.lit(buckets).cast("long").alias("buckets"), F.lit(width).alias("id_bytes")).write.parquet(f"{folder}/size")
    _with_bucket(entries, buckets).groupBy("bucket").applyInPandas(_index_bucket, _INDEX).write.parquet(f"{folder}/index")
    return store
