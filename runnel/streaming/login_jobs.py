"""Stream jobs over login records.

Each job takes a streaming DataFrame of login records in arrival order (from
Kafka, a landing folder or a replayed table) with the ``login_events``
columns, starts a query and returns it. Pass ``trigger=UNTIL_CAUGHT_UP`` to
process what is there and stop; the default polls every five seconds. A
stopped query restarts from its checkpoint without losing or repeating output.
Jobs whose records can be late against a per-record watermark have a
``flush_*`` step for the end of a finite input.

The alerts per account and the windows with allowed lateness are keyed jobs:
``stamp_logins`` publishes the records that are in time, and the keyed job, a
query of its own that may run beside it, streams those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from runnel.functions.events import normalized_type
from runnel.streaming import alerts, stamped, state, windows
from runnel.streaming.keyed_windows import open_until, window_firings
from runnel.streaming.new_addresses import new_addresses
from runnel.streaming.runner import start_batches, start_parquet_sink
from runnel.streaming.sequences import EventSequence, match_sequences

LOGIN_COLUMNS = ["event_id", "user_id", "ip", "event_type", "event_ms", "cnt", "arrival_ts",
                 "user_agent"]
WINDOW = windows.WindowSpec(size_ms=3000, delay_ms=1000)
REDUCED_WINDOW = windows.WindowSpec(size_ms=3000, delay_ms=1000, all_move_watermark=True)
AVERAGED_WINDOW = windows.WindowSpec(size_ms=3000, delay_ms=1000, all_move_watermark=True,
                                     skip_null_values=True)
LATENESS_MS = 1000
REPEATED_FAILURE = EventSequence("repeated failure", ("fail", "fail"), 1000)
#: Published by ``stamp_logins``.
LOGINS = ("event_id long, user_id string, ip string, event_type string, kind string, event_ms long, cnt int, "
          "arrival_ts timestamp_ntz")


def each_record_once(process, state_root: str):
    """``process`` without records that an earlier micro-batch had.

    Copies of a record share their arrival time and follow it at once, so it is
    enough to remember the ids of the latest arrival time of the last
    micro-batch and of all. Records whose arrival time is before those of an
    earlier micro-batch, as a lagging partition brings them, count as arriving now.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        arrivals = batch.select("event_id", "arrival_ts")
        seen = state.previous_state(spark, state_root, "arrivals", batch_id, arrivals.schema)
        last = arrivals.agg(F.max("arrival_ts")).first()[0]
        before = seen.agg(F.max("arrival_ts")).first()[0]
        latest = [F.lit(t) for t in {last, before} if t is not None]
        state.write_state(arrivals.union(seen).where(F.col("arrival_ts").isin(latest)).distinct(),
                          state_root, "arrivals", batch_id)
        process(batch.join(seen.select("event_id"), "event_id", "left_anti"), batch_id)
    return run


def _start(stream: DataFrame, process, work_dir: str, trigger: dict | None) -> StreamingQuery:
    records = stream.select(*[c for c in LOGIN_COLUMNS if c != "user_agent"])
    return start_batches(records, each_record_once(process, f"{work_dir}/state"),
                         f"{work_dir}/checkpoint", trigger)


def replay_to_table(stream: DataFrame, output: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Land every record, repeats included, unchanged in a Parquet table."""
    return start_parquet_sink(stream.select(*LOGIN_COLUMNS), output, checkpoint, trigger)


def stamp_logins(stream: DataFrame, work_dir: str, trigger: dict | None = None,
                 lateness_ms: int | None = None) -> StreamingQuery:
    """Publish the logins of known accounts under ``<work_dir>/logins``, stamped
    with the watermark they met. Late ones are dropped: those at or before the
    watermark, or, given ``lateness_ms``, those whose 3-second window is closed
    that long. In the latter case logins without an account don't move the watermark."""
    accept = F.col("event_ms") > F.col("watermark_ms") if lateness_ms is None else (
        F.col("watermark_ms") < open_until(WINDOW.size_ms, lateness_ms))

    def prepare(batch: DataFrame, _: int) -> DataFrame:
        records = batch.withColumn("kind", normalized_type())
        return records if lateness_ms is None else records.where(F.col("user_id").isNotNull())

    process = stamped.stamp_batches(f"{work_dir}/logins", f"{work_dir}/state", LOGINS, "user_id",
                                    ["arrival_ts", "event_id"], prepare, accept, id_col="event_id")
    return start_batches(stream.select(*[c for c in LOGIN_COLUMNS if c != "user_agent"]), process,
                         f"{work_dir}/checkpoint-logins", trigger)


def end_logins(spark: SparkSession, work_dir: str) -> None:
    """End of a finite input: the keyed jobs' next run gives all that still waits for later logins."""
    stamped.end_of_input(spark, f"{work_dir}/logins", LOGINS)


def _keyed(spark: SparkSession, work_dir: str, job, trigger: dict | None) -> StreamingQuery:
    """Run ``job`` on the published logins and append its rows to ``<work_dir>/out``."""
    logins = stamped.stamped_stream(spark, f"{work_dir}/logins", LOGINS)
    return start_parquet_sink(job(logins), f"{work_dir}/out", f"{work_dir}/checkpoint", trigger)


def fail_alerts(spark: SparkSession, work_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """A warning for every two failures in a row of one account less than a second apart."""
    def job(logins: DataFrame) -> DataFrame:
        found = match_sequences(logins, [REPEATED_FAILURE], ["event_id"], ["ip", "event_type"])
        return found.selectExpr("user_id", "last_ip AS ip", "last_event_type AS event_type", "first_event_id",
                                "last_event_id AS second_event_id", "first_event_ms AS first_ms",
                                "last_event_ms AS second_ms")
    return _keyed(spark, work_dir, job, trigger)


def enriched_fail_alerts(spark: SparkSession, accounts: DataFrame, work_dir: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """The warnings of ``fail_alerts`` joined with their account before they are
    written; those of unknown accounts have empty account fields."""
    def job(logins: DataFrame) -> DataFrame:
        found = match_sequences(logins, [REPEATED_FAILURE], ["event_id"], ["ip"])
        known = accounts.select("user_id", "display_name", "tier", "country")
        return found.join(known, "user_id", "left").selectExpr(
            "last_event_id AS second_event_id", "user_id", "last_ip AS ip", "last_event_ms AS second_ms",
            "display_name", "tier", "country")
    return _keyed(spark, work_dir, job, trigger)


def sequence_alerts(spark: SparkSession, sequences: list[EventSequence], work_dir: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Every match of the named ``sequences`` of event types, per account."""
    def job(logins: DataFrame) -> DataFrame:
        return match_sequences(logins, sequences, ["event_id"], ["ip"]).selectExpr(
            "sequence AS pattern", "last_event_id", "user_id", "first_event_id", "first_event_ms AS first_ms",
            "last_event_ms AS last_ms", "last_ip AS ip")
    return _keyed(spark, work_dir, job, trigger)


def new_address_alerts(spark: SparkSession, work_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """A warning for every successful login from an address new to its account."""
    def job(logins: DataFrame) -> DataFrame:
        return new_addresses(logins.where("user_id IS NULL OR kind = 'success' AND ip IS NOT NULL"))
    return _keyed(spark, work_dir, job, trigger)


def window_fold_late(spark: SparkSession, work_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Per-account 3-second totals of ``cnt`` with one second of allowed
    lateness: every firing, on time and then once per accepted late record.
    ``stamp_logins`` has to allow the same lateness."""
    return _keyed(spark, work_dir, lambda logins: window_firings(logins, WINDOW.size_ms, LATENESS_MS), trigger)


def global_fail_alerts_stream(stream: DataFrame, work_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Failure warnings across all accounts, late attempts dropped; alerts
    appended under ``<work_dir>/out``."""
    process = alerts.final_matches(alerts.fail_pairs(), 1000, f"{work_dir}/state", f"{work_dir}/out")
    return _start(stream, process, work_dir, trigger)


def flush_global_fail_alerts(spark: SparkSession, work_dir: str) -> None:
    alerts.flush_matches(spark, alerts.fail_pairs(), f"{work_dir}/state", f"{work_dir}/out")


def read_global_fail_alerts(spark: SparkSession, work_dir: str) -> DataFrame:
    return state.read_output(spark, f"{work_dir}/out", alerts.ALERT_SCHEMA)


def window_sum_stream(stream: DataFrame, work_dir: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Per-account 3-second window totals, each written once when closed."""
    process = windows.closed_window_totals(WINDOW, f"{work_dir}/state", f"{work_dir}/out")
    return _start(stream, process, work_dir, trigger)


def flush_window_sum(spark: SparkSession, work_dir: str) -> None:
    windows.flush_closed_window_totals(spark, f"{work_dir}/state", f"{work_dir}/out")


def read_window_sums(spark: SparkSession, work_dir: str) -> DataFrame:
    return state.read_output(spark, f"{work_dir}/out", windows.CLOSED_SCHEMA)


def window_reduce_stream(stream: DataFrame, work_dir: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Per account and 3-second window the first record to arrive, with ``cnt``
    added up, written once when the window closes."""
    process = windows.closed_window_totals(REDUCED_WINDOW, f"{work_dir}/state", f"{work_dir}/out",
                                           windows.FIRST_RECORD_SCHEMA)
    return _start(stream, process, work_dir, trigger)


def flush_window_reduce(spark: SparkSession, work_dir: str) -> None:
    windows.flush_closed_window_totals(spark, f"{work_dir}/state", f"{work_dir}/out",
                                       windows.FIRST_RECORD_SCHEMA)


def read_window_reduce(spark: SparkSession, work_dir: str) -> DataFrame:
    closed = state.read_output(spark, f"{work_dir}/out", windows.FIRST_RECORD_SCHEMA)
    return closed.select("user_id", "first.ip", "first.event_type", "first.event_ms",
                         F.col("total").alias("cnt"))


def window_average_stream(stream: DataFrame, work_dir: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Per account and 3-second window the mean of ``cnt``, kept as a sum and a
    count until the window closes; records without ``cnt`` join no window."""
    process = windows.closed_window_totals(AVERAGED_WINDOW, f"{work_dir}/state", f"{work_dir}/out")
    return _start(stream, process, work_dir, trigger)


def read_window_average(spark: SparkSession, work_dir: str) -> DataFrame:
    """Closed windows of ``window_average_stream``; ``flush_window_sum`` closes the last ones."""
    return read_window_sums(spark, work_dir).select(
        "user_id", "window_end", "rows", "total", (F.col("total") / F.col("rows")).alias("average"))


def window_fire_per_row_stream(stream: DataFrame, work_dir: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """The window's running ``cnt`` total emitted for every accepted record."""
    process = windows.running_window_totals(WINDOW, f"{work_dir}/state", f"{work_dir}/out")
    return _start(stream, process, work_dir, trigger)


def read_running_totals(spark: SparkSession, work_dir: str) -> DataFrame:
    schema = T.StructType([
        T.StructField("event_id", T.LongType()), T.StructField("user_id", T.StringType()),
        T.StructField("window_end", T.LongType()), T.StructField("first_ms", T.LongType()),
        T.StructField("running_total", T.LongType())])
    return state.read_output(spark, f"{work_dir}/out", schema)


def window_lateness_native(stream: DataFrame, output: str, checkpoint: str,
                           delay_plus_lateness: str = "2 seconds",
                           trigger: dict | None = None) -> StreamingQuery:
    """Per-account 3-second window totals with Spark's own watermark set to
    the delay plus the allowed lateness, in ``update`` mode: each micro-batch
    emits the windows it changed. Cheaper than the per-record forms, but the
    watermark only moves between micro-batches, so which late records count
    depends on how the stream is cut. A window keeps its records' ids, so that a
    redelivered record counts once."""
    events = (stream.where(F.col("user_id").isNotNull())
              .withColumn("event_time", F.timestamp_millis("event_ms"))
              .withWatermark("event_time", delay_plus_lateness))
    totals = (events.groupBy("user_id", F.window("event_time", "3 seconds"))
              .agg(F.collect_set(F.struct("event_id", "cnt")).alias("records"))
              .select("user_id", F.unix_millis(F.col("window.end")).alias("window_end"),
                      F.aggregate("records", F.lit(0).cast("long"),
                                  lambda total, r: total + F.coalesce(r["cnt"], F.lit(0))).alias("total"),
                      F.size("records").cast("long").alias("rows")))

    def land(batch: DataFrame, batch_id: int) -> None:
        state.write_output(batch.withColumn("batch_id", F.lit(batch_id)), output, batch_id)

    return start_batches(totals, land, checkpoint, trigger, output_mode="update")
