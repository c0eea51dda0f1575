"""A stream source with offsets per topic partition, over a log of broker
messages kept as Parquet files.

``spark.readStream.format("message_log")`` reads such a log as it would read
the broker: it subscribes to a topic or a pattern of topics, begins at given
offsets, and records with every micro-batch how far each topic partition was
read. A restarted query goes on from there. Topics, partitions and files that
appear later are picked up by the next micro-batch. Messages below the recorded
offset of their partition are not read again, even if they are delivered anew.

Finding the newest offsets takes the files' own statistics where a row group
holds one topic partition and all of its messages count, as in logs written by
``write_message_log``; otherwise only the columns with the position are read,
once per file. A micro-batch reads one row group per task, and only those that
can hold its offsets.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

SCHEMA = ("topic string, kafka_partition int, kafka_offset long, msg_key string, value string, "
          "msg_ts timestamp_ntz")
COLUMNS = ["topic", "kafka_partition", "kafka_offset", "msg_key", "value", "msg_ts"]
POSITION = ["topic", "kafka_partition", "kafka_offset", "msg_ts"]
EARLIEST = 0

Offsets = dict[str, int]  # next offset by "topic/partition"


def partition_name(topic: str, partition: int) -> str:
    return f"{topic}/{partition}"


@dataclass(frozen=True)
class Block:
    """A row group of a log file, and the offsets it has of each topic partition."""
    path: str
    row_group: int
    first: Offsets
    after: Offsets


@dataclass
class BlockRange(InputPartition):
    """What a task reads: the offsets from ``start`` up to ``end`` in one row group."""
    path: str
    row_group: int
    start: Offsets
    end: Offsets


class MessageLogReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.filesystem, self.root = open_path(options["path"])
        name, pattern = options.get("subscribe"), options.get("subscribepattern")
        if (name is None) == (pattern is None):
            raise ValueError("give exactly one of subscribe and subscribePattern")
        self.wanted = re.compile(re.escape(name) if name is not None else pattern)
        self.begin: Offsets = json.loads(options.get("startingoffsets", "{}"))
        until = options.get("until")
        self.until = datetime.fromisoformat(until) if until else None
        self.blocks: dict[str, list[Block]] = {}

    def refresh(self) -> None:
        """Learn the offsets in files that were not there before."""
        found = self.filesystem.get_file_info(self.root)
        files = [found] if found.is_file else self.filesystem.get_file_info(
            fs.FileSelector(self.root, recursive=True, allow_not_found=True))
        for file in files:
            hidden = any(part[:1] in "._" for part in file.path[len(self.root):].split("/") if part)
            if file.is_file and not hidden and file.path not in self.blocks:
                with self.filesystem.open_input_file(file.path) as f:
                    parquet = pq.ParquetFile(f)
                    self.blocks[file.path] = [self.block(parquet, file.path, i)
                                              for i in range(parquet.num_row_groups)]

    def block(self, parquet: pq.ParquetFile, path: str, row_group: int) -> Block:
        names = parquet.schema_arrow.names
        group = parquet.metadata.row_group(row_group)
        topic, partition, offset = (group.column(names.index(c)).statistics for c in POSITION[:3])
        known = all(s is not None and s.has_min_max for s in (topic, partition, offset))
        if self.until is None and known and topic.min == topic.max and partition.min == partition.max:
            where = partition_name(topic.min, partition.min)
            return Block(path, row_group, {where: offset.min}, {where: offset.max + 1})
        rows = parquet.read_row_group(row_group, columns=POSITION)
        if self.until is not None:
            rows = rows.filter(pc.less(rows["msg_ts"], pa.scalar(self.until, rows["msg_ts"].type)))
        spans = rows.group_by(POSITION[:2]).aggregate([("kafka_offset", "min"), ("kafka_offset", "max")])
        spans = [(partition_name(r["topic"], r["kafka_partition"]), r["kafka_offset_min"], r["kafka_offset_max"])
                 for r in spans.to_pylist()]
        return Block(path, row_group, {w: least for w, least, _ in spans}, {w: most + 1 for w, _, most in spans})

    def initialOffset(self) -> dict:
        return dict(self.begin)

    def latestOffset(self) -> dict:
        self.refresh()
        latest = dict(self.begin)
        for block in (b for blocks in self.blocks.values() for b in blocks):
            for where, after in block.after.items():
                if self.wanted.fullmatch(where.rpartition("/")[0]):
                    latest[where] = max(latest.get(where, EARLIEST), after)
        return latest

    def partitions(self, start: dict, end: dict) -> list[BlockRange]:
        if not self.blocks:  # a restarted query repeats its last micro-batch first
            self.refresh()
        ranges = []
        for block in (b for blocks in self.blocks.values() for b in blocks):
            here = [w for w, after in block.after.items()
                    if w in end and block.first[w] < end[w] and after > start.get(w, EARLIEST)]
            if here:
                ranges.append(BlockRange(block.path, block.row_group, {w: start.get(w, EARLIEST) for w in here},
                                         {w: end[w] for w in here}))
        return ranges

    def read(self, partition: BlockRange) -> Iterator[pa.RecordBatch]:
        wheres = list(partition.end)
        start, end = (pa.array([o[w] for w in wheres], pa.int64()) for o in (partition.start, partition.end))
        with self.filesystem.open_input_file(partition.path) as f:
            parquet = pq.ParquetFile(f)
            for batch in parquet.iter_batches(row_groups=[partition.row_group], columns=COLUMNS):
                number = pc.cast(batch.column("kafka_partition"), pa.string())
                place = pc.index_in(pc.binary_join_element_wise(batch.column("topic"), number, "/"), pa.array(wheres))
                offset = batch.column("kafka_offset")
                wanted = pc.and_(pc.greater_equal(offset, start.take(place)), pc.less(offset, end.take(place)))
                rows = batch.select(COLUMNS).filter(wanted)  # drops rows of other partitions, which compare as null
                times = pc.cast(rows.column("msg_ts"), pa.timestamp("us"))  # in UTC
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], times], names=COLUMNS)


class MessageLog(DataSource):
    """The ``message_log`` format. Options: ``path``; ``subscribe`` (a topic) or
    ``subscribePattern`` (matched against whole names); ``startingOffsets``, a
    JSON object of next offsets by ``topic/partition``, others start at their
    earliest message; ``until``, to read only messages appended before a time."""

    @classmethod
    def name(cls) -> str:
        return "message_log"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> MessageLogReader:
        return MessageLogReader({k.lower(): v for k, v in self.options.items()})


def open_path(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a local path or a URI."""
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path.removeprefix("file:")


def message_stream(spark: SparkSession, path: str, topic: str | None = None, pattern: str | None = None,
                   starting_offsets: Offsets | None = None, until: str | None = None) -> DataFrame:
    """The messages of a log as a stream; see ``MessageLog`` for the options."""
    spark.dataSource.register(MessageLog)
    given = {"subscribe": topic, "subscribePattern": pattern, "until": until,
             "startingOffsets": json.dumps(starting_offsets) if starting_offsets else None}
    return (spark.readStream.format("message_log").option("path", path)
            .options(**{k: v for k, v in given.items() if v is not None}).load())


def write_message_log(messages: DataFrame, path: str) -> None:
    """Append messages to a log, sorted by topic partition and offset, so that
    its files' statistics tell where they belong."""
    position = [F.col(c) for c in POSITION[:3]]
    (messages.select(*COLUMNS).repartitionByRange(*position).sortWithinPartitions(*position)
     .write.mode("append").parquet(path))
