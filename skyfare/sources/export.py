"""Export of the whole trip source as compressed Parquet shards, exposed as an external table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def export_parquet(df: DataFrame, path: str, compression: str = "gzip") -> None:
    """Writes every row and column, unfiltered, as one compressed shard per partition."""
    df.write.mode("errorifexists").option("compression", compression).parquet(path)


def external_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Registers a Parquet folder as an external table unless the name is taken; returns the table."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")
    return spark.table(name)
