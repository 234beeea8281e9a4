"""Copies of the sample tables for tests that change them."""

from pyspark.sql import functions as F

from termlens.schemas import INPUTS, PERSON_TABLES


def copy_without(spark, src, dst, drop_people):
    for name in INPUTS:
        df = spark.read.schema(INPUTS[name]).parquet(f"{src}/{name}.parquet")
        if name in PERSON_TABLES:
            df = df.where(~F.col("person_id").isin(drop_people))
        df.write.mode("overwrite").parquet(f"{dst}/{name}.parquet")
