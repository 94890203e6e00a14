"""Ordered statistics: top-k, k-th largest, positions and sliding maxima.

None of these puts all rows of a busy group into one task.  Top-k filters on
``row_number`` so the planner inserts a partial ``WindowGroupLimit`` before the
shuffle (each map task forwards at most k rows per group).  Positions within a
group are computed from a global range sort, whose bounds split a busy group
over several tasks, and sliding windows then run over fixed-size blocks of
positions with a halo of k - 1 rows from the block before.  For sliding windows,
groups that are not busy are numbered within one task each, which saves the
range sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.joins import hot_counts
from tidemark.session import shared_dir

_ROW_ID = "__row_id"
_PART = "__part"
_FIRST = "__first"
_BEFORE = "__before"
_BLOCK = "__block"
_OWN = "__own_block"


def top_k(
    df: DataFrame,
    group: list[str],
    value: str,
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The ``k`` largest non-null values per group with their rank 1..k.

    Equal values take consecutive ranks.  Rows with a null group part or value
    are left out.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*group).orderBy(F.col(value).desc())
    present = F.col(value).isNotNull()
    for g in group:
        present = present & F.col(g).isNotNull()
    return (
        df.select(*group, value)
        .where(present)
        .withColumn(rank_col, F.row_number().over(w))
        .where(F.col(rank_col) <= k)
        .select(*group, F.col(rank_col).cast("int").alias(rank_col), value)
    )


def kth_largest(
    df: DataFrame, group: list[str], value: str, k: int, out: str = "kth"
) -> DataFrame:
    """The k-th largest value per group counting duplicates, or the smallest
    value when the group has fewer than k."""
    ranked = top_k(df, group, value, k)
    return ranked.groupBy(*group).agg(F.min(value).alias(out))


def positions(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    out: str = "seq",
) -> DataFrame:
    """Number the rows of each group 1, 2, ... in ``order``.

    The rows are range-sorted by group and order, which splits a busy group
    over several partitions, and tagged with ``monotonically_increasing_id``.
    The sorted, tagged rows are checkpointed so the tags stay fixed.  A small
    table of (group, partition) runs, at most one per partition for any group,
    gives each run the number of rows before it; a row's position is that
    count plus its offset inside the run.  Rows tied on every order column get
    consecutive positions in an arbitrary order.
    """
    shared_dir(df.sparkSession)
    keys = [F.col(g) for g in group]
    tagged = (
        df.orderBy(*keys, *order)
        .withColumn(_ROW_ID, F.monotonically_increasing_id())
        .withColumn(_PART, F.spark_partition_id())
    )
    tagged = tagged.checkpoint(eager=True)
    runs = tagged.groupBy(*group, _PART).agg(
        F.min(_ROW_ID).alias(_FIRST), F.count(F.lit(1)).alias("__n")
    )
    before = Window.partitionBy(*group).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1
    )
    runs = runs.withColumn(
        _BEFORE, F.coalesce(F.sum("__n").over(before), F.lit(0))
    ).drop("__n")
    return (
        tagged.join(runs, on=[*group, _PART], how="inner")
        .withColumn(out, F.col(_BEFORE) + (F.col(_ROW_ID) - F.col(_FIRST)) + 1)
        .drop(_ROW_ID, _PART, _FIRST, _BEFORE)
    )


def _positions_in_task(
    df: DataFrame, group: list[str], order: list[Column], out: str
) -> DataFrame:
    """:func:`positions` with each group in one task: one shuffle, nothing stored.

    The id of a group's first row follows from the number of rows that its
    partition holds before it, so it is the same each time it is computed.  The
    number of partitions is given, as Spark could otherwise merge some of them
    on one side of the join only.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartition(tasks, *group)
        .sortWithinPartitions(*group, *order)
        .withColumn(_ROW_ID, F.monotonically_increasing_id())
    )
    first = tagged.groupBy(*group).agg(F.min(_ROW_ID).alias(_FIRST))
    return (
        tagged.join(first, on=group, how="inner")
        .withColumn(out, F.col(_ROW_ID) - F.col(_FIRST) + 1)
        .drop(_ROW_ID, _FIRST)
    )


def sliding_max(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    value: str,
    k: int,
    out: str = "max_value",
    seq: str = "seq",
    block_rows: int = 1 << 16,
    split_rows: int = 1 << 24,
) -> DataFrame:
    """Maximum of ``value`` over every k consecutive rows of each group.

    Only full windows are returned: one row per group and position ``seq >= k``
    of the window's last row.  A group with fewer than k rows gives nothing.
    Rows with a null group part or value must be removed by the caller, since
    they have no place in the order.  Project ``df`` to the group, order and
    value columns first so that only those are shuffled.

    Groups of more than ``split_rows`` rows are numbered by :func:`positions`,
    the others in one task each.  The windows of all of them run over blocks of
    ``block_rows`` positions.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    rows = df.groupBy(*group).agg(F.count(F.lit(1)).alias("__n"))
    busy = hot_counts(rows, group, "__n", split_rows)
    if busy is None:
        ranked = _positions_in_task(df, group, order, seq)
        return _sliding_by_block(ranked, group, value, k, out, seq, block_rows)
    busy = F.broadcast(busy.select(*group))
    ordinary = _positions_in_task(df.join(busy, group, "left_anti"), group, order, seq)
    split = positions(df.join(busy, group, "left_semi"), group, order, seq)
    return _sliding_by_block(ordinary, group, value, k, out, seq, block_rows).unionByName(
        _sliding_by_block(split, group, value, k, out, seq, block_rows)
    )


def _sliding_by_block(
    ranked: DataFrame, group: list[str], value: str, k: int, out: str, seq: str, block_rows: int
) -> DataFrame:
    """Sliding maxima of numbered rows, each group split into blocks of positions."""
    block = max(block_rows, k - 1, 1)
    own = F.floor((F.col(seq) - 1) / block)
    # Each row goes to its own block; the last k - 1 rows of a block are also
    # copied into the next one, as the halo its first windows need.
    in_halo = F.pmod(F.col(seq) - 1, F.lit(block)) >= F.lit(block - (k - 1))
    targets = F.when(in_halo, F.array(own, own + 1)).otherwise(F.array(own))
    window = (
        Window.partitionBy(*group, _BLOCK).orderBy(seq).rowsBetween(-(k - 1), 0)
    )
    return (
        ranked.select(*group, seq, value, own.alias(_OWN), F.explode(targets).alias(_BLOCK))
        .withColumn(out, F.max(value).over(window))
        .where((F.col(_BLOCK) == F.col(_OWN)) & (F.col(seq) >= k))
        .select(*group, F.col(seq).cast("long").alias(seq), out)
    )

