"""Full refreshes: replace every row of a warehouse table from its source.

Each tick overwrites the rows and keeps the table definition; running two
ticks over the same source gives the same table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.operators.projections import project
from tidemark.sources.warehouse import overwrite_rows
from tidemark.streaming.periodic import start_periodic


def refresh_table(source: DataFrame, table: str, columns: list[str]) -> None:
    """Replace all rows of ``table`` with ``columns`` of ``source``, by position."""
    overwrite_rows(project(source, columns), table)


def start_refresh(
    spark: SparkSession,
    read_source: Callable[[], DataFrame],
    table: str,
    columns: list[str],
    checkpoint: str,
    every_seconds: int = 30,
    once: bool = False,
):
    """Refresh ``table`` from a fresh scan of its source on every tick."""

    def tick(_: int) -> None:
        refresh_table(read_source(), table, columns)

    return start_periodic(spark, tick, checkpoint, every_seconds, once)
