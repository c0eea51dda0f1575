"""Documents as token ids in ORC files.

A file holds a contiguous range of documents in ascending order of their id.
ORC's integer run-length encoding packs the ids of a vocabulary of 50,000 into
about two bytes each. Row indexes and Bloom filters on the document id let a
reader of a few documents skip the other stripes, and a reader of everything
takes each stripe in a task of its own.

Every row knows how many ids stand before it in its file. Adding the sums of
the files before gives its place in the whole corpus, without a pass in one task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runnel.llm.batches import utf8
from runnel.llm.packing import END_ID, tokenizer_file
from runnel.llm.tokens import grouped, tokenizer_on_executors
from runnel.session import scratch_path
from runnel.tables import read_table

COLUMNS = "file int, before long, n_tokens long, ids array<int>"
STRIPE_BYTES = 64 << 20
INDEX_ROWS = 10_000     # rows to a row index entry and a Bloom filter
FALSE_POSITIVES = 0.01  # of a Bloom filter


def encode_in_order(docs: DataFrame, tokenizer_path: str, key: str, text: str) -> DataFrame:
    """The ids of every document with an end id, in ascending order of ``key``
    over the partitions and within each."""
    kind = docs.schema[key].dataType.simpleString()
    load = tokenizer_on_executors(docs.sparkSession, tokenizer_path)

    def encode(batches):
        tokenizer, file, before = load(), TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = [t.decode("utf-8", "replace") for t in utf8(batch.column(1))]
            at = 0
            for group in grouped(texts):
                found = [np.append(ids, END_ID) for ids in tokenizer.encode(group)]
                sizes = np.array([len(ids) for ids in found], dtype=np.int64)
                ends = np.cumsum(sizes)
                ids = pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                    pa.array(np.concatenate(found).astype(np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(found)), pa.array(np.full(len(found), file, np.int32)),
                     pa.array(before + ends - sizes), pa.array(sizes), ids],
                    names=[key, "file", "before", "n_tokens", "ids"])
                at, before = at + len(found), before + int(ends[-1])

    # Rows of one id are told apart by their texts, so that they needn't share a file.
    order = [F.col(f"`{key}`"), F.xxhash64(f"`{text}`")]
    ordered = docs.select(f"`{key}`", f"`{text}`").repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.mapInArrow(encode, f"`{key}` {kind}, {COLUMNS}")


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, key: str = "doc_id",
                      text: str = "text", stripe_bytes: int = STRIPE_BYTES) -> None:
    """Write the token ids of all documents into a new ``folder``.

    A null or empty text is the end id alone. Rows that share a key, null
    included, are written one after another, each on its own. Other columns of
    ``docs`` are not read. An empty table gives files without rows.
    """
    (encode_in_order(docs, tokenizer_path, key, text).write
     .option("orc.stripe.size", stripe_bytes).option("orc.row.index.stride", INDEX_ROWS)
     .option("orc.bloom.filter.columns", key).option("orc.bloom.filter.fpp", FALSE_POSITIVES)
     .orc(folder))


def read_token_files(spark: SparkSession, folder: str, key: str = "doc_id", kind: str = "long",
                     only: Iterable | None = None) -> DataFrame:
    """Documents written by ``write_token_files``: ``key``, ``file``, ``before``
    (ids before the document in its file), ``n_tokens`` and ``ids``. With
    ``only``, the documents of these keys; stripes that can't hold them are skipped."""
    files = spark.read.schema(f"`{key}` {kind}, {COLUMNS}").orc(folder)
    return files if only is None else files.where(F.col(f"`{key}`").isin(list(only)))


def corpus_positions(tokens: DataFrame, key: str = "doc_id") -> DataFrame:
    """Per document of ``tokens``, as read from its files: ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32``, the checksum of its ids
    as little-endian unsigned 32-bit integers.

    What is broadcast is one row of two numbers per file.
    """
    kind = tokens.schema[key].dataType.simpleString()

    def check(batches):
        for batch in batches:
            ids = batch.column(3)
            offsets = ids.offsets.to_numpy()
            flat = np.ascontiguousarray(ids.values.to_numpy(), dtype="<u4")
            sums = [zlib.crc32(flat[a:b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums, pa.int64())],
                names=[key, "file", "before", "n_tokens", "ids_crc32"])

    files = (tokens.groupBy("file").agg(F.sum("n_tokens").alias("size"))
             .select("file", (F.sum("size").over(Window.orderBy("file")) - F.col("size")).alias("earlier")))
    checked = tokens.select(f"`{key}`", "file", "before", "ids").mapInArrow(
        check, f"`{key}` {kind}, file int, before long, n_tokens long, ids_crc32 long")
    return checked.join(F.broadcast(files), "file").select(
        f"`{key}`", (F.col("before") + F.col("earlier")).alias("start"), "n_tokens", "ids_crc32")


def documents_from_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token files, and what is read back of each."""
    folder = scratch_path(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer_file())
    return corpus_positions(read_token_files(spark, folder))
