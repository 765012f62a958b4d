"""Collapsing repeated deliveries and replayed rows.

Both jobs pick one row per natural key with a single hash aggregation whose
value is ``min``/``max`` of a struct led by the tie-break order.  The
aggregation is partial (map-side), so a key that holds a large share of the
rows is reduced on every mapper before the shuffle and never collects in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    count_as: str | None = None,
    last: bool = False,
) -> DataFrame:
    """One row per ``key``: the row that comes first (or last) in ``order``.

    ``order`` must make rows of a key distinct; ``values`` are returned from
    the chosen row.  ``count_as`` adds the number of rows of the key.
    """
    pick = F.max if last else F.min
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *[F.col(v) for v in values])
    aggs = [pick(packed).alias("_best")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*key).agg(*aggs)
    return out.select(*key, *[F.col("_best")[v].alias(v) for v in values], *([count_as] if count_as else []))
