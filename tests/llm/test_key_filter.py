from pyspark.sql import functions as F

from runnel.llm.key_filter import likely_rows


def test_rows_with_a_key_stay_and_few_others(spark):
    df = spark.range(20_000).select((F.col("id") % 10_000).alias("id"), F.col("id").cast("string").alias("text"))
    keys = spark.range(0, 10_000, 100)
    got = likely_rows(df, keys)
    assert got.schema == df.schema and got.join(keys, "id").count() == 200
    assert got.count() < 220
    assert likely_rows(df, keys.where("false")).count() == 0
