"""Dense numbering of a whole result without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the full sort order (Spark samples
the keys, so a hot value of a leading column is still split across tasks),
sorted within each partition and given a local index. The tagged rows are
written once to the session's checkpoint folder, so the per-partition counts
and the numbering read the very same partitions (a second evaluation could
sample different range bounds). The counts, one row per partition, are
summed into offsets and broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetbook.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def global_row_number(df: DataFrame, order: Sequence[Column], name: str,
                      offset: Column | int = 0) -> DataFrame:
    """Add ``name`` = ``offset`` + 1..N in ``order``.

    ``order`` must be a total order (end with a unique tie-break) for the
    numbers to be repeatable.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    mid = F.monotonically_increasing_id()
    tagged = (ranged.withColumn("_fb_mid", mid)
              .withColumn("_fb_part", F.shiftright("_fb_mid", _LOCAL_BITS))
              .withColumn("_fb_local", F.col("_fb_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)))
    checkpoint_root(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_fb_part").agg(F.count(F.lit(1)).alias("_fb_n"))
    # One row per partition: a window over it is small by construction.
    before = Window.orderBy("_fb_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_fb_part",
                            F.coalesce(F.sum("_fb_n").over(before), F.lit(0)).alias("_fb_offset"))
    base = offset if isinstance(offset, Column) else F.lit(offset)
    out = (tagged.join(F.broadcast(offsets), "_fb_part")
           .withColumn(name, (base + F.col("_fb_offset") + F.col("_fb_local") + 1).cast("bigint")))
    return out.drop("_fb_mid", "_fb_part", "_fb_local", "_fb_offset")
