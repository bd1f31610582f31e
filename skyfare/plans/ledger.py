"""The store's record of what was begun and what was finished.

Files of a table can be half replaced when a run stops. Each rewrite of a
table is therefore noted before it starts and after it ends, and each load of
trips when it is stored and when silver trips hold it, so the next run knows
what to make good. Notes are rows that are only ever added.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from skyfare.sources.layers import Layers, append, read_or_empty

SCHEMA = "subject string, item string, event string"


class Ledger:
    def __init__(self, spark: SparkSession, layers: Layers):
        self.spark, self.path = spark, layers.path("meta", "ledger")

    def note(self, subject: str, items: Iterable[str], event: str) -> None:
        rows = [(subject, item, event) for item in items]
        if rows:
            append(self.spark.createDataFrame(rows, SCHEMA).coalesce(1), self.path)

    def items(self, subject: str, event: str, but_not: str | None = None) -> list[str]:
        """Items with an event, without those that also have another: one for each load or rewrite."""
        notes = (read_or_empty(self.spark, self.path, T.StructType.fromDDL(SCHEMA))
                 .where(f"subject = '{subject}'").select("item", "event").distinct().collect())
        others = {row["item"] for row in notes if row["event"] == but_not}
        return sorted(row["item"] for row in notes if row["event"] == event and row["item"] not in others)

    def cut_off(self, subject: str) -> list[str]:
        """Rewrites that began and never ended."""
        return self.items(subject, "begun", but_not="ended")

    @contextmanager
    def rewriting(self, subject: str, whole: bool = True) -> Iterator[None]:
        """Notes the rewrite of a table. One of the whole table also makes good those that were cut off."""
        before, item = self.cut_off(subject) if whole else [], uuid.uuid4().hex
        self.note(subject, [item], "begun")
        yield
        self.note(subject, [*before, item], "ended")
