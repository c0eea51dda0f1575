"""Silent keys on a feed that is cut into many micro-batches. The lines are made up for the test."""

from runnel.streaming import feed_jobs
from runnel.streaming.runner import UNTIL_CAUGHT_UP, run_until_caught_up


def test_silence_is_reported_while_it_lasts(spark, scratch):
    minute = lambda m, s=0, ms=0: f"2024-03-05T10:{m:02}:{s:02}.{ms:03}Z"
    parts = [[f"{minute(0)},a,1", f"{minute(1)},b,1", f"{minute(2)},c,1"],
             [f"{minute(11)},b,1", "bad line", f"{minute(10, 59, 500)},a,1", f"{minute(12, 5)},b,1"],
             [f"{minute(22, 5, 0)},b,1", f"{minute(12, 4)},c,1"], [f"{minute(22, 5)},c,1"]]
    schema, seen = "line_id long, value string", []

    def run_keyed():
        run_until_caught_up(feed_jobs.silence_alerts(spark, scratch, UNTIL_CAUGHT_UP))
        rows = {(r.key, r.state, r.at_ms - 1_709_632_800_000) for r in spark.read.parquet(f"{scratch}/out").collect()}
        seen.append(rows - set().union(*seen))

    for i, lines in enumerate(parts):
        spark.createDataFrame([(10 * i + k, x) for k, x in enumerate(lines)], schema).write.mode("append").parquet(
            f"{scratch}/in")
        stream = spark.readStream.schema(schema).parquet(f"{scratch}/in")
        run_until_caught_up(feed_jobs.stamp_feed(stream, scratch, UNTIL_CAUGHT_UP))
        run_keyed()
    feed_jobs.end_feed(spark, scratch)
    run_keyed()
    at = lambda m, s=0, ms=0: 60_000 * m + 1000 * s + ms
    assert seen == [set(), {("a", "silent", at(10)), ("a", "back", at(10, 59, 500)), ("c", "silent", at(12))},
                    {("a", "silent", at(20, 59, 500))}, set(), {("c", "back", at(22, 5))}]
