"""The layer store: raw, silver and gold tables as Parquet folders under one root.

Tables are addressed by path (`{root}/{layer}/{table}`), so they live on the
shared file system every executor can reach, and any engine can read them.
Day-partitioned tables are written after a rebalance on the partition
column: every task then writes few day folders, and a day holding a large
share of the rows is still split across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ids of trips and cabs are long hexadecimal numbers, most of what a trip's row takes.
HEX_IDS = ("unique_key", "taxi_id")

# How the tables' files are packed. The larger dictionary lists each of a file's cabs once, however many
# they are; with Parquet's usual 1 MB, files with over 8,000 cabs would spell out every trip's.
FILE_OPTIONS = {"compression": "zstd", "parquet.dictionary.page.size": str(16 * 1024 * 1024)}


class Layers:
    """Paths of the layer tables below one root folder."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    @property
    def raw_trips(self) -> str:
        return self.path("raw", "trips")

    @property
    def raw_weather(self) -> str:
        return self.path("raw", "weather")

    @property
    def silver_trips(self) -> str:
        return self.path("silver", "trips")

    @property
    def silver_weather(self) -> str:
        return self.path("silver", "weather")

    @property
    def daily_summary(self) -> str:
        return self.path("gold", "daily_summary")

    @property
    def hourly_analysis(self) -> str:
        return self.path("gold", "hourly_analysis")

    @property
    def hourly_sketches(self) -> str:
        return self.path("gold", "hourly_sketches")


def _is_missing_path(error: AnalysisException) -> bool:
    return error.getCondition() == "PATH_NOT_FOUND"


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """Reads a stored table, or returns None when it does not exist.

    Only a missing path counts as "no table"; any other read error is raised.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if _is_missing_path(error):
            return None
        raise


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A stored table, or an empty one of the given schema when it is missing."""
    df = read_table(spark, path, schema)
    return df if df is not None else spark.createDataFrame([], schema)


def pack_ids(df: DataFrame) -> DataFrame:
    """Keeps hexadecimal ids as bytes, in half the space. Ids of any other form stay text."""
    ids = [c for c in HEX_IDS if c in df.columns]
    as_bytes = {f"_{c}_bytes": F.when(F.lower(F.hex(F.unhex(c))) == F.col(c), F.unhex(c)) for c in ids}
    return df.withColumns(as_bytes).withColumns({c: F.when(F.col(f"_{c}_bytes").isNull(), F.col(c)) for c in ids})


def unpack_ids(df: DataFrame) -> DataFrame:
    """Undoes pack_ids: every id is the text it was."""
    packed = {c: f"_{c}_bytes" for c in HEX_IDS if f"_{c}_bytes" in df.columns}
    return (df.withColumns({c: F.coalesce(F.lower(F.hex(b)), F.col(c)) for c, b in packed.items()})
            .drop(*packed.values()))


def _spread_by(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Groups rows by the partition columns before a partitioned write.

    The rebalance hint hashes rows by the partition columns, and adaptive
    execution then splits any day larger than the advisory partition size
    over several tasks and merges small ones, so a day holding a third of all
    rows is written by many tasks and a quiet day by one. Unlike a range
    repartition it needs no sampling pass over the input. Ids travel as bytes.
    """
    return unpack_ids(pack_ids(df).hint("rebalance", *partition_by)) if partition_by else df


def overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = (), in_place: bool = False) -> None:
    """Replaces a whole table. Rows that lie grouped by the partition columns can be written in place."""
    ((df if in_place else _spread_by(df, partition_by)).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").options(**FILE_OPTIONS)
     .partitionBy(*partition_by).parquet(path))


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str], in_place: bool = False) -> None:
    """Replaces only the partitions present in df; other partitions keep their files."""
    ((df if in_place else _spread_by(df, partition_by)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").options(**FILE_OPTIONS)
     .partitionBy(*partition_by).parquet(path))


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Adds rows to a table in one write, creating it if needed."""
    (_spread_by(df, partition_by).write.mode("append").options(**FILE_OPTIONS)
     .partitionBy(*partition_by).parquet(path))


def declare(spark: SparkSession, path: str, schema: T.StructType, partition_by: Sequence[str] = ()) -> None:
    """Creates an empty table with the given schema unless one exists."""
    if read_table(spark, path, schema) is None:
        spark.createDataFrame([], schema).write.mode("ignore").partitionBy(*partition_by).parquet(path)
