"""What the corpus operators share: stored intermediates and word splitting."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.session import new_workspace
from skyfare.sources.tables import table_path

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes df to the cluster's shared folder and reads it back.

    This cuts the lineage, so a lost executor costs a re-read and no rebuild,
    and gives Spark the true size, by which it decides whether to broadcast.
    """
    spark = df.sparkSession
    path = new_workspace(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with value computed once per row, also where body uses it inside lambdas."""
    return F.element_at(F.transform(F.array(value), body), 1)


def word_array(text: Column) -> Column:
    """The words of a text, as runs of characters outside BLANKS; none for null."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def slices(texts: list[str | None], most_chars: int) -> Iterator[tuple[int, list[str]]]:
    """Runs of neighbouring texts of about most_chars in all, each with the position of its first text.

    Bounds what vectorised code holds at a time; a longer text comes alone.
    """
    start, run, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text or ""
        if run and size + len(text) > most_chars:
            yield start, run
            start, run, size = i, [], 0
        run.append(text)
        size += len(text)
    if run:
        yield start, run
