"""Ordered scans within groups that stay balanced when one group is huge.

A plain ``Window.partitionBy(key).orderBy(pos)`` sends every row of a key
to one task.  Change logs are skewed (one service account can carry a tenth
of all changes; one topic partition holds all of its records), so the scans
here run in three steps:

1. ``repartitionByRange(key, pos)`` cuts the sorted rows into balanced
   slices; a hot key spans many slices.  The slice number
   (``spark_partition_id``) rises with ``(key, pos)``.
2. The window runs per ``(key, slice)``: no group is larger than a slice.
3. A summary per ``(key, slice)`` (at most one row per slice and key) carries
   the previous slices' state -- last row, counts, maxima -- into the next
   slice, joined back on ``(key, slice)``.

The sliced rows are checkpointed (reliably, to ``spark.checkpoint.dir``)
between steps 1 and 2: that cuts the lineage and pins one slicing for both
branches even when a lost executor forces a recomputation.

Every result equals the plain window over the whole group.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import ensure_checkpoint_dir

_SLICE = "_slice"


@dataclass
class Scan:
    """What to compute for each row, in ``order`` within its ``by`` group.

    prev / next: columns of the row before / after it (as structs ``_prev``,
    ``_next``); position: ``_pos``, the 1-based rank of the row, or with the
    name of a boolean column the number of flagged rows up to and including
    this one; running_max: the greatest value
    of a column over the earlier rows (``_max_before``); last_non_null: the
    latest non-null value of a column over the earlier rows (``_last_before``).
    """

    prev: list[str] = field(default_factory=list)
    next: list[str] = field(default_factory=list)
    position: bool | str = False
    running_max: str | None = None
    last_non_null: str | None = None


SLICE_BYTES = 256 * 1024 * 1024


def slice_count(df: DataFrame, slice_bytes: int = SLICE_BYTES) -> int:
    """Slices for a range repartition: the optimizer's size estimate divided
    by ``slice_bytes``, and never fewer than the shuffle partitions.

    A range repartition with a set count is not resized by adaptive
    execution, so the count has to grow with the input here.
    """
    spark = df.sparkSession
    base = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    if size >= 1 << 56:  # the optimizer has no estimate: it assumes a share of the greatest long
        return base
    return max(base, -(-size // slice_bytes))


def ordered_scan(df: DataFrame, by: list[str], order: list[str], scan: Scan,
                 slices: int | None = None) -> DataFrame:
    """Add the columns of ``scan`` to every row.  ``order`` must be unique within a group."""
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = slices or slice_count(df)
    # Range bounds come from a sample of the input, whose row order after a
    # shuffle is not fixed; the sliced rows are written once to the shared
    # checkpoint folder so the window and the carry read the same slicing.
    sliced = df.repartitionByRange(n, *by, *order).withColumn(_SLICE, F.spark_partition_id()) \
        .checkpoint(eager=True)
    keys = [*by, _SLICE]
    w = Window.partitionBy(*keys).orderBy(*order)
    before = w.rowsBetween(Window.unboundedPreceding, -1)

    local = [F.col(c) for c in sliced.columns]
    summary = [F.count(F.lit(1)).alias("_cnt")]
    if scan.prev:
        local.append(F.lag(F.struct(*scan.prev)).over(w).alias("_prev_local"))
        summary.append(F.max_by(F.struct(*scan.prev), F.struct(*order)).alias("_last_row"))
    if scan.next:
        local.append(F.lead(F.struct(*scan.next)).over(w).alias("_next_local"))
        summary.append(F.min_by(F.struct(*scan.next), F.struct(*order)).alias("_first_row"))
    if scan.position:
        flag = F.lit(1) if scan.position is True else F.when(F.col(scan.position), 1).otherwise(0)
        upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local.append(F.sum(flag).over(upto).alias("_pos_local"))
        summary[0] = F.sum(flag).alias("_cnt")
    if scan.running_max:
        local.append(F.max(scan.running_max).over(before).alias("_max_local"))
        summary.append(F.max(scan.running_max).alias("_max_slice"))
    if scan.last_non_null:
        local.append(F.last(scan.last_non_null, ignorenulls=True).over(before).alias("_lnn_local"))
        summary.append(F.max_by(F.col(scan.last_non_null),
                                F.when(F.col(scan.last_non_null).isNotNull(), F.struct(*order)))
                       .alias("_lnn_slice"))

    scanned = sliced.select(*local)
    # The summary reads the window's input shuffle, so both use one slicing.
    per_slice = scanned.groupBy(*keys).agg(*summary)
    ws = Window.partitionBy(*by).orderBy(_SLICE) if by else Window.orderBy(_SLICE)
    ws_before = ws.rowsBetween(Window.unboundedPreceding, -1)
    carry = [F.col(c) for c in keys]
    if scan.prev:
        carry.append(F.last("_last_row", ignorenulls=True).over(ws_before).alias("_prev_carry"))
    if scan.next:
        carry.append(F.first("_first_row", ignorenulls=True)
                     .over(ws.rowsBetween(1, Window.unboundedFollowing)).alias("_next_carry"))
    if scan.position:
        carry.append(F.coalesce(F.sum("_cnt").over(ws_before), F.lit(0)).alias("_pos_carry"))
    if scan.running_max:
        carry.append(F.max("_max_slice").over(ws_before).alias("_max_carry"))
    if scan.last_non_null:
        carry.append(F.last("_lnn_slice", ignorenulls=True).over(ws_before).alias("_lnn_carry"))
    carried = per_slice.select(*carry)

    out = scanned.join(carried, on=keys, how="left")
    result = [F.col(c) for c in df.columns]
    if scan.prev:
        result.append(F.coalesce("_prev_local", "_prev_carry").alias("_prev"))
    if scan.next:
        result.append(F.coalesce("_next_local", "_next_carry").alias("_next"))
    if scan.position:
        result.append((F.col("_pos_local") + F.col("_pos_carry")).alias("_pos"))
    if scan.running_max:
        result.append(_greatest_nullable(F.col("_max_local"), F.col("_max_carry")).alias("_max_before"))
    if scan.last_non_null:
        result.append(F.coalesce("_lnn_local", "_lnn_carry").alias("_last_before"))
    return out.select(*result)


def _greatest_nullable(a: Column, b: Column) -> Column:
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(F.greatest(a, b))
