"""Dense surrogate ids without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task,
and ``monotonically_increasing_id()`` is not dense.  Here rows are split into
parts, numbered inside each part, and shifted by the running total of the
parts before them.  :func:`dense_ids` parts rows by a hash of their key into
65,536 buckets; :func:`ordered_ids`, whose ids follow an order, by ranges of
all its columns, so that ties in the first ones do not collect in one task.
The table of part sizes has one row per part (and group), so broadcasting it
is bounded; ``group`` must therefore be a low-cardinality column such as a
target table.  Ids do not depend on the number of partitions or tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monsoon.session import use_checkpoint_root

# Hash buckets: fixed, so ids never depend on partitioning; the bucket-size
# table has at most this many rows per group, whatever the data size.
HASH_BUCKETS = 1 << 16
def dense_ids(
    df: DataFrame,
    order: Sequence[str],
    group: Sequence[str] = (),
    start: Column | None = None,
    out: str = "id",
    buckets: int | None = None,
    materialize: bool = True,
) -> DataFrame:
    """Add ``out`` = ``start`` + 1, 2, ... n within each ``group``.

    ``order`` must identify rows uniquely within a group; a hash of it fixes
    which row gets which id.
    ``start`` is a column of the input (for example the largest id already
    stored for the row's group); it defaults to 0.

    The numbered rows are read twice (for bucket sizes and for the ids).
    With ``materialize`` they are written once to the checkpoint folder so
    the input is not computed twice; pass False when the input is already
    cached (a micro-batch).
    """
    group = list(group)
    bucket = F.pmod(F.xxhash64(*order), F.lit(buckets or HASH_BUCKETS))
    w = Window.partitionBy(*group, "_bk").orderBy(*order)
    numbered = df.withColumn("_bk", bucket.cast("int")).withColumn("_rn", F.row_number().over(w))
    if materialize:
        use_checkpoint_root(df.sparkSession)
        numbered = numbered.checkpoint()
    sizes = numbered.groupBy(*group, "_bk").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*group).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group, "_bk", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    base = start if start is not None else F.lit(0)
    joined = numbered.join(F.broadcast(offsets), [*group, "_bk"])
    return joined.select(*df.columns, (base + F.col("_off") + F.col("_rn")).cast("bigint").alias(out))


def ordered_ids(df: DataFrame, order: Sequence[str | Column], start: Column | None = None, out: str = "id") -> DataFrame:
    """Add ``out`` = ``start`` + 1, 2, ... n in the order of ``order``, NULLs first.

    ``order`` must identify rows uniquely.  The sorted rows are written once to
    the checkpoint folder, since both the part sizes and the ids read them.
    """
    use_checkpoint_root(df.sparkSession)
    # A sorted part's number fills the upper bits, a row's place in it the other 33.
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_at", 33).alias("_part")
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(part).agg(F.count(F.lit(1)).alias("_c"))
    offsets = sizes.select("_part", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    base = start if start is not None else F.lit(0)
    place = F.col("_at").bitwiseAND((1 << 33) - 1)
    joined = placed.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return joined.select(*df.columns, (base + F.col("_off") + place + 1).cast("bigint").alias(out))
