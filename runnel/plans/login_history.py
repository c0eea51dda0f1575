"""Figures that build on each other: daily figures kept up to date load by load,
and risk that spreads from alerted accounts over shared addresses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.events import is_type, zero_if_null
from runnel.operators.iterate import iterate
from runnel.operators.windows import distinct_events
from runnel.plans.login_patterns import fail_alerts_by_user
from runnel.session import checkpoint_root, scratch_path
from runnel.streaming.state import exists, publish
from runnel.tables import read_table

DAY_MS = 86_400_000
FIGURES = "day date, revision int, new_rows long, attempts long, fails long, accounts long, load_date date"
ACCOUNTS = "day date, user_id string, load_date date"
SPREAD = 0.85       # of a node's risk goes to its neighbours each round
RISK_ROUNDS = 10


def utc_day(ms: Column) -> Column:
    return F.date_from_unix_date(F.floor(ms / F.lit(DAY_MS)).cast("int"))


def earlier_loads(spark: SparkSession, folder: str, columns: str, load_date: date) -> DataFrame:
    """What the loads before ``load_date`` stored in ``folder``."""
    if not exists(spark, folder):
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(folder).where(F.col("load_date") < F.lit(load_date))


def apply_load(rows: DataFrame, store: str, load_date: date) -> None:
    """Publish new figures for every day that a load holds rows of.

    ``rows`` are the load's attempts with their ``day``. New figures are the
    day's last ones plus what the load adds; accounts count when no earlier load
    had them on that day. Only days of this load are read and written. A load
    that was applied before changes nothing, and one that broke off is completed.
    """
    spark = rows.sparkSession
    figures, accounts = f"{store}/figures", f"{store}/accounts"
    part = f"load_date={load_date.isoformat()}"
    if exists(spark, f"{figures}/{part}"):
        return
    new = distinct_events(rows).groupBy("day", "user_id").agg(
        F.count("*").alias("rows"), F.count_if(is_type("fail")).alias("fails")).checkpoint()
    days = [r.day for r in new.select("day").distinct().collect()]  # at most the calendar's
    known = earlier_loads(spark, accounts, ACCOUNTS, load_date).where(F.col("day").isin(days))
    publish(new.where("user_id is not null").select("day", "user_id")
            .join(known, ["day", "user_id"], "left_anti").sortWithinPartitions("day"), f"{accounts}/{part}")
    added = (spark.read.schema("day date, user_id string").parquet(f"{accounts}/{part}")
             .groupBy("day").agg(F.count("*").alias("new_accounts")))
    last = latest_figures(earlier_loads(spark, figures, FIGURES, load_date)).select(
        "day", *(F.col(c).alias(f"last_{c}") for c in ("revision", "attempts", "fails", "accounts")))
    publish(new.groupBy("day").agg(F.sum("rows").alias("new_rows"), F.sum("fails").alias("new_fails"))
            .join(added, "day", "left").join(last, "day", "left")
            .select("day", F.coalesce(F.col("last_revision") + 1, F.lit(0)).alias("revision"), "new_rows",
                    (F.col("new_rows") + zero_if_null("last_attempts")).alias("attempts"),
                    (F.col("new_fails") + zero_if_null("last_fails")).alias("fails"),
                    (zero_if_null("new_accounts") + zero_if_null("last_accounts")).alias("accounts"))
            .coalesce(1), f"{figures}/{part}")


def latest_figures(figures: DataFrame) -> DataFrame:
    """Each day's figures as last published."""
    rest = [c for c in figures.columns if c != "day"]
    return (figures.groupBy("day").agg(F.max_by(F.struct(*rest), "revision").alias("last"))
            .select("day", "last.*"))


def daily_restatements(events: DataFrame, store: str) -> DataFrame:
    """Apply the nightly loads of ``events`` to ``store`` in order of their UTC
    date of arrival, and return all figures as they were published."""
    spark = events.sparkSession
    checkpoint_root(spark)
    arrived = utc_day(F.unix_millis(F.col("arrival_ts").cast("timestamp")))
    loads = events.select("event_id", "user_id", "event_type", utc_day(F.col("event_ms")).alias("day"),
                          arrived.alias("load_date"))
    for (load_date,) in sorted(loads.select("load_date").distinct().collect()):
        apply_load(loads.where(F.col("load_date") == F.lit(load_date)).drop("load_date"), store, load_date)
    return earlier_loads(spark, f"{store}/figures", FIGURES, date.max).select(
        "day", "load_date", "revision", "new_rows", "attempts", "fails", "accounts")


def login_daily_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily login figures as published after each nightly load, late records restating earlier days."""
    return daily_restatements(read_table(spark, data_dir, "login_events"),
                              scratch_path(spark, "daily-figures"))


def spread_risk(links: DataFrame, seeds: DataFrame, rounds: int = RISK_ROUNDS) -> DataFrame:
    """Risk of every account and address after some rounds of spreading.

    ``links`` are distinct pairs of ``user_id`` and ``ip``, ``seeds`` distinct
    ``user_id`` values that have links. Risk starts at the seeds in equal
    parts. Each round every node hands most of its risk to its neighbours in
    equal parts, and the rest returns to the seeds. Without seeds there are no
    rows.
    """
    n_seeds = seeds.count()
    if not n_seeds:
        return links.sparkSession.createDataFrame([], "kind string, id string, risk double")
    account = F.struct(F.lit("account").alias("kind"), F.col("user_id").alias("id"))
    address = F.struct(F.lit("address").alias("kind"), F.col("ip").alias("id"))
    both = links.select(F.explode(F.array(F.struct(account.alias("source"), address.alias("target")),
                                          F.struct(address.alias("source"), account.alias("target"))))
                        .alias("link")).select("link.*")
    nodes = (both.groupBy("source").agg(F.count("*").alias("degree"))
             .join(seeds.select(account.alias("source"), F.lit(1.0 / n_seeds).alias("start")), "source", "left")
             .select("source", "degree", F.coalesce("start", F.lit(0.0)).alias("start"))).checkpoint()
    # Every node has a link, so each round's sums cover them all.
    shares = (both.join(nodes.select("source", "degree"), "source")
              .join(nodes.select(F.col("source").alias("target"), "start"), "target")).checkpoint()

    def spread(risk: DataFrame) -> DataFrame:
        received = F.sum(F.col("risk") / F.col("degree"))
        return (shares.join(risk, "source").groupBy("target")
                .agg((SPREAD * received + (1 - SPREAD) * F.max("start")).alias("risk"))
                .withColumnRenamed("target", "source"))

    risk = iterate(nodes.select("source", F.col("start").alias("risk")), spread, rounds, checkpoint_every=5)
    return risk.select("source.kind", "source.id", "risk")


def login_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely shared addresses tie each account and address to accounts with
    repeated-failure warnings."""
    checkpoint_root(spark)
    events = read_table(spark, data_dir, "login_events")
    links = events.where("user_id is not null and ip is not null").select("user_id", "ip").distinct().checkpoint()
    alerted = fail_alerts_by_user(events).select("user_id").distinct()
    return spread_risk(links, alerted.join(links, "user_id", "left_semi").checkpoint())


# DuckDB statements of the same results over the tables as views.
DAILY_RESTATEMENTS_SQL = """
WITH d AS (SELECT DISTINCT event_id, user_id, coalesce(lower(trim(event_type)) = 'fail', false) AS f,
                  CAST(make_timestamp(event_ms * 1000) AS DATE) AS day, CAST(arrival_ts AS DATE) AS load_date
           FROM login_events),
l AS (SELECT day, load_date, row_number() OVER (PARTITION BY day ORDER BY load_date) - 1 AS revision
      FROM (SELECT DISTINCT day, load_date FROM d))
SELECT l.day, l.load_date, CAST(revision AS INTEGER) AS revision,
       count(*) FILTER (WHERE d.load_date = l.load_date) AS new_rows, count(*) AS attempts,
       count(*) FILTER (WHERE f) AS fails, count(DISTINCT user_id) AS accounts
FROM l JOIN d ON d.day = l.day AND d.load_date <= l.load_date GROUP BY ALL
"""
