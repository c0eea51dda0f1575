"""Running a function over Arrow batches of a table, one row in, one row out."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

TYPES = {"long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(),
         "boolean": pa.bool_(), "binary": pa.binary()}
TEXTS = 1000  # that a function works on at once, which bounds what it needs in memory
SEPARATORS = bytes(c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else
                   c + 32 if 65 <= c <= 90 else 32 for c in range(256))


def plain_words(text: bytes) -> list[bytes]:
    """Words of UTF-8 ``text`` with A-Z in lower case: runs of ASCII letters,
    ASCII digits and any characters beyond ASCII."""
    return text.translate(SEPARATORS).split()


def utf8(column: pa.Array) -> list[bytes]:
    """A text column as UTF-8 bytes; null as no bytes."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def small_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches of at most ``TEXTS``, none of them empty."""
    for batch in batches:
        for at in range(0, batch.num_rows, TEXTS):
            yield batch.slice(at, TEXTS)


def map_texts(df: DataFrame, key: str, text: str, prepare: Callable[[], Callable], schema: str
              ) -> DataFrame:
    """``key`` of every row followed by what a function makes of its text.

    ``prepare`` runs once per task and returns the function; that takes the
    UTF-8 texts of a batch and returns one list or array per further column of
    ``schema``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = prepare()
        for batch in small_batches(batches):
            columns = function(utf8(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                names=names)

    kind = df.schema[key].dataType.simpleString()
    full = f"`{key}` {kind}, {schema}"
    names, types = [key], []
    for part in schema.split(","):
        name, kind = part.split()
        names.append(name)
        types.append(TYPES[kind])
    return df.select(key, text).mapInArrow(run, full)
