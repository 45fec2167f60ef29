"""Dense row numbering and neighbour access without a single-partition window.

An unpartitioned ``row_number()`` moves every row into one task.  Instead the
rows are range-partitioned on the sort key (the range partitioner splits a hot
leading key across partitions because it samples the whole composite key),
sorted within each range, and numbered by position inside the range plus the
count of all earlier ranges.  The table of range counts has one row per range,
so broadcasting it is bounded by the partition count, not by the data.

Range bounds come from sampling, and Spark seeds that sampling per execution,
so two passes over the same input may cut the ranges differently.  The rows
are therefore tagged with their range and position once and checkpointed to
the cluster's reliable checkpoint folder; the counting pass and the numbering
pass both read those stored tags, also when a lost executor forces a later
stage to be recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SortKey = str | Column


def _sort_columns(order_by: Sequence[SortKey]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the session's checkpoint folder.

    The folder is the one the cluster names in ``spark.checkpoint.dir``; it must
    be shared storage, which is why no local fallback is invented here.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        raise RuntimeError(
            "no checkpoint folder is set: configure spark.checkpoint.dir "
            "(or SparkContext.setCheckpointDir) to a shared folder"
        )
    return df.checkpoint(eager=True)


def range_count(df: DataFrame) -> int:
    """Number of ranges used for numbering: the session's shuffle parallelism."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def number_rows(
    df: DataFrame,
    order_by: Sequence[SortKey],
    id_col: str = "unique_id",
    start: int = 1,
    ranges: int | None = None,
) -> DataFrame:
    """Add consecutive ids ``start, start+1, ...`` following ``order_by``.

    String keys sort ascending with nulls last.  The ordering should be total
    (end with a unique key); ties are broken by the remaining columns' values
    only as far as the sort is stable.
    """
    ranges = ranges or range_count(df)
    keys = _sort_columns(order_by)
    ranged = df.repartitionByRange(ranges, *keys).sortWithinPartitions(*keys)
    tagged = reliable_checkpoint(
        ranged.select(
            "*",
            F.spark_partition_id().alias("_range"),
            (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias("_pos"),
        )
    )
    counts = tagged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range: the window runs over at most `ranges` rows.
    offsets = counts.select(
        "_range",
        (F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")).alias(
            "_offset"
        ),
    )
    numbered = tagged.join(F.broadcast(offsets), "_range").select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + F.col("_pos") + F.lit(start)).cast("long").alias(id_col),
    )
    return numbered


def number_small(df: DataFrame, order_by: Sequence[SortKey], id_col: str = "unique_id", start: int = 1) -> DataFrame:
    """Consecutive ids for a frame bounded by the catalogue (at most a few hundred rows).

    A plain global window is right here: the frame's size does not grow with
    the data, so one task is enough.
    """
    w = Window.orderBy(*_sort_columns(order_by))
    return df.withColumn(id_col, (F.row_number().over(w) + F.lit(start - 1)).cast("long"))


def with_previous(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[SortKey],
    carry: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Attach the preceding row's ``carry`` columns within each partition group.

    Rows are numbered globally in (partition, order) order, and the previous
    row is found by an equi-join on ``seq - 1``: a unique, evenly spread key,
    so a long or hot group never lands in one task.  The first row of a group
    gets nulls.
    """
    seq = "_seq"
    numbered = number_rows(df, [*partition_by, *order_by], seq)
    prev = numbered.select(
        (F.col(seq) + 1).alias(seq),
        *[F.col(c).alias(f"_pk_{c}") for c in partition_by],
        *[F.col(c).alias(f"{prefix}{c}") for c in carry],
    )
    joined = numbered.join(prev, seq, "left")
    same = F.lit(True)
    for c in partition_by:
        same = same & F.col(c).eqNullSafe(F.col(f"_pk_{c}"))
    out = joined.select(
        *[F.col(c) for c in numbered.columns],
        *[F.when(same, F.col(f"{prefix}{c}")).alias(f"{prefix}{c}") for c in carry],
    )
    return out.drop(seq)


def carry_forward(
    numbered: DataFrame, seq: str, partition_by: Sequence[str], values: dict[str, Column], rows_a_block: int = 250_000
) -> DataFrame:
    """For each row, the latest non-null value of each expression among it and the earlier rows of its group.

    ``numbered`` carries dense positions ``seq`` that keep each group together
    (see :func:`number_rows`).  The positions are cut into equal blocks: a window
    looks back inside the row's block, and one row per block and group carries
    the last values over the border.  So a long group is shared by many tasks.
    """
    rows = numbered.select(
        "*", F.floor(F.col(seq) / rows_a_block).alias("_block"), *[v.alias(f"_in_{name}") for name, v in values.items()]
    )
    tails = rows.groupBy("_block", *partition_by).agg(
        *[F.max(F.when(F.col(f"_in_{n}").isNotNull(), F.struct(seq, F.col(f"_in_{n}").alias("v")))).alias(f"_tail_{n}") for n in values]
    )
    earlier = Window.partitionBy(*partition_by).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = tails.select(
        F.col("_block").alias("_to_block"), *[F.col(c).alias(f"_of_{c}") for c in partition_by],
        *[F.last(f"_tail_{n}", ignorenulls=True).over(earlier)["v"].alias(f"_carried_{n}") for n in values],
    )
    inside = Window.partitionBy("_block", *partition_by).orderBy(seq).rowsBetween(Window.unboundedPreceding, 0)
    looked = rows.select("*", *[F.last(f"_in_{n}", ignorenulls=True).over(inside).alias(f"_inside_{n}") for n in values])
    same = F.col("_block") == F.col("_to_block")
    for c in partition_by:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    return looked.join(carried, same, "left").select(
        *numbered.columns, *[F.coalesce(f"_inside_{n}", f"_carried_{n}").alias(n) for n in values]
    )


def trailing_mean(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[SortKey],
    value: str,
    n: int,
    out_col: str = "moving_average",
) -> DataFrame:
    """Mean of ``value`` over each row and the ``n - 1`` rows before it in its group.

    Null unless ``n`` rows precede-or-equal the row within its group and all of
    their values are non-null.  Each row is sent to the ``n`` positions whose
    frame contains it, and the frames are summed by an aggregate keyed on the
    global position: an n-fold, evenly spread shuffle instead of a window that
    holds a whole group in one task.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    seq = "_seq"
    numbered = number_rows(df, [*partition_by, *order_by], seq)
    pk = [F.col(c) for c in partition_by]
    spread = numbered.select(
        F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("_j"), F.col(seq), *pk, F.col(value)
    ).select((F.col(seq) + F.col("_j")).alias(seq), *pk, F.col(value))
    frames = spread.groupBy(seq, *partition_by).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(value).alias("_values"),
        F.sum(value).alias("_sum"),
    )
    same_group = F.col(f"n.{seq}") == F.col(f"f.{seq}")
    for c in partition_by:  # rows with a null key form a group too
        same_group = same_group & F.col(f"n.{c}").eqNullSafe(F.col(f"f.{c}"))
    joined = numbered.alias("n").join(frames.alias("f"), same_group, "left")
    mean = F.when(
        (F.col("_rows") == n) & (F.col("_values") == n), F.col("_sum").cast("double") / F.lit(float(n))
    )
    return joined.select(*[F.col(f"n.{c}") for c in df.columns], mean.alias(out_col))
