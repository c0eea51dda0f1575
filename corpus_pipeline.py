"""From raw documents to packed training sequences.

Each stage reads what the one before it wrote and works on all of it. Stages
but the last return documents with their columns as they came in.

Rows stand for themselves, so a row without an id, or one of several with the same
id, passes each stage once or goes for the stage's own reason. Only near-duplicates
are told by id: rows that share one stay or go together, and those without stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.decontamination import find_benchmark_text
from runnel.llm.near_duplicates import near_duplicate_classes
from runnel.llm.packing import pack_documents, tokenizer_file
from runnel.llm.quality_rules import keep_passing
from runnel.llm.repeats import remove_repeats
from runnel.session import scratch_path
from runnel.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return keep_passing(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every class of near-duplicates: that with the least id."""
    copies = near_duplicate_classes(docs.select("doc_id", "text")).where("doc_id != class_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti")


def repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without byte strings that an earlier document has; those with
    nothing left go. ``n_chars`` follows the text."""
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    left = remove_repeats(docs, carry=others).where(F.trim("kept_text") != "")
    return left.withColumns({"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}).select(
        docs.columns)


def benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    found = find_benchmark_text(rows, read_table(spark, sf_dir, "benchmark"), key="row")
    return found.where("not contaminated").select("row.*")


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' tokens, placed in sequences of equal length."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated text", repeated_text),
    ("benchmark text", benchmark_text),
    ("sequences", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table, each stage's result written to the
    shared scratch folder and read again by the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
