"""Text and CSV files: reading folder trees and writing delimited output.

Lines are split on ``\\n`` only, so a line ending in ``\\r`` keeps it, blank
lines stay, and very long lines are read whole. Compression is chosen by file
extension (``.gz`` files are read through the gzip codec, one task per file,
since gzip cannot be split).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runnel.functions.text import word_tokens

LINE_SEP = "\n"
PERSON_SCHEMA = T.StructType([T.StructField("name", T.StringType()),
                              T.StructField("age", T.IntegerType())])
AGE_PATTERN = r"^[+-]?\d+\z"
# Never equal to a field, so that an empty field reads as empty text, not null.
_NO_NULL_TOKEN = "\u0000"
# A CSV field: quoted, with quotes inside doubled, or plain.
_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'
TWO_FIELDS = rf"^{_FIELD},{_FIELD}\z"


def read_lines(spark: SparkSession, folder: str, recursive: bool = True,
               file_glob: str | None = None) -> DataFrame:
    """One row (``value``) per line of every file in ``folder``; with
    ``recursive`` also of every sub-folder, and with ``file_glob`` only of
    files whose name matches it (for example ``*.gz``)."""
    reader = spark.read.option("lineSep", LINE_SEP)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.text(folder)


def located_lines(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Lines as ``value`` with their ``file``, the start of the file ``block``
    that a task read them from, and a ``row`` number that rises within it."""
    return read_lines(spark, folder, recursive).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"))


def with_line_numbers(some: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``line_no``, counted from 1 within its file, to ``some`` rows of the
    ``located_lines`` that ``lines`` holds in full. Files are read in parallel;
    what goes into a line's number is one count per earlier block of its file."""
    blocks = lines.groupBy("file", "block").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = F.sum("lines").over(Window.partitionBy("file").orderBy("block")) - F.col("lines")
    return some.join(blocks.select("file", "block", "first", earlier.alias("earlier")), ["file", "block"]).withColumn(
        "line_no", F.col("earlier") + F.col("row") - F.col("first") + 1).drop("first", "earlier")


def parse_person(line: Column) -> Column:
    """A ``name,age`` line, of which one trailing CR is not data, to
    ``struct<line, name, age, problem>``. Quotes around a field are removed and
    doubled ones inside read as one; spaces stay. The ``problem`` is ``fields``
    if there aren't exactly two, also in an empty line or one with an open quote,
    or ``age`` if that is no whole number that fits an int, else null."""
    body = F.regexp_replace(line, r"\r\z", "")

    def field(place: int) -> Column:
        raw = F.regexp_extract(body, TWO_FIELDS, place)
        return F.when(raw.startswith('"'), F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))).otherwise(raw)

    age = F.when(field(2).rlike(AGE_PATTERN), field(2).try_cast("int"))
    return F.struct(body.alias("line"), field(1).alias("name"), age.alias("age"),
                    F.when(~body.rlike(TWO_FIELDS), "fields").when(age.isNull(), "age").alias("problem"))


def rejected_people(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Lines of ``name,age`` files that ``read_people_csv`` can't load: ``file``,
    ``line_no`` (the header is line 1), ``line`` and ``problem`` (see ``parse_person``)."""
    lines = located_lines(spark, folder, recursive)
    bad = lines.withColumn("person", parse_person(F.col("value"))).where("person.problem IS NOT NULL")
    return with_line_numbers(bad, lines).where("line_no > 1").select(
        "file", "line_no", "person.line", "person.problem")


def read_people_csv(spark: SparkSession, folder: str, recursive: bool = True,
                    quarantine_path: str | None = None) -> DataFrame:
    """CSV files with the header line ``name,age`` into typed records. The
    header itself has no valid age. Other lines that can't be loaded go to
    ``quarantine_path`` (see ``rejected_people``)."""
    if quarantine_path:
        rejected_people(spark, folder, recursive).write.parquet(quarantine_path)
    people = read_lines(spark, folder, recursive).select(parse_person(F.col("value")).alias("person"))
    return people.where("person.problem IS NULL").select("person.name", "person.age")


def word_histogram(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """Occurrences of each upper-cased word token (``word``, ``count``); each
    task counts its own lines first, so the shuffle carries one row per word
    per task."""
    return (lines.select(F.explode(word_tokens(text_col)).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("count")))


def write_word_counts(counts: DataFrame, folder: str) -> None:
    """Write ``WORD COUNT`` lines into ``folder``, replacing what it held."""
    (counts.select(F.concat_ws(" ", "word", F.col("count").cast("string")).alias("value"))
     .write.mode("overwrite").option("lineSep", LINE_SEP).text(folder))


def read_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    lines = spark.read.option("lineSep", LINE_SEP).text(folder)
    return lines.select(F.substring_index("value", " ", 1).alias("word"),
                        F.substring_index("value", " ", -1).cast("long").alias("count"))


def write_delimited(df: DataFrame, folder: str, sep: str = "|",
                    sort_by: list[str] | None = None) -> None:
    """Headerless delimited files, one per task, each sorted by ``sort_by``
    (no global sort), replacing the folder's contents. Surrounding spaces of
    values are kept."""
    if sort_by:
        df = df.sortWithinPartitions(*sort_by)
    (df.write.mode("overwrite").option("sep", sep).option("header", "false")
     .option("lineSep", LINE_SEP).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(folder))


def read_delimited(spark: SparkSession, folder: str, schema: T.StructType,
                   sep: str = "|", strict: bool = True) -> DataFrame:
    """Read headerless delimited files with a fixed schema; under ``strict``
    a row that does not fit the schema fails the read."""
    return (spark.read.schema(schema).option("sep", sep).option("header", "false")
            .option("mode", "FAILFAST" if strict else "PERMISSIVE").option("escape", '"')
            .option("nullValue", _NO_NULL_TOKEN)
            .option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false")
            .csv(folder))
