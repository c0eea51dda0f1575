"""Routing parsed rows to a result and a quarantine table in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.session import scratch_path


def split_by_flag(df: DataFrame, flag: str, good_cols: list, bad_cols: list,
                  quarantine_path: str) -> DataFrame:
    """Write ``df`` once, partitioned by the boolean ``flag``; copy the false
    side's ``bad_cols`` to ``quarantine_path`` and return the true side's
    ``good_cols``. The parse behind ``df`` runs once, and each side is read
    back by partition pruning."""
    spark = df.sparkSession
    routed = scratch_path(spark, "routed")
    flagged = df.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    flagged.write.partitionBy(flag).parquet(routed)
    both = spark.read.schema(flagged.schema).parquet(routed)
    both.where(~F.col(flag)).select(*bad_cols).write.parquet(quarantine_path)
    return both.where(F.col(flag)).select(*good_cols)
