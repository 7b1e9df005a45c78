"""Balanced shards from a consistent-hash ring with bounded loads.

Keys hash onto a ring of fixed cells. Every shard owns many virtual nodes on
the ring, and a cell belongs to the next virtual node clockwise. A shard takes
cells only up to its capacity; a cell that no longer fits continues clockwise
to the next shard with room. Only the totals of the cells, a fixed number
whatever the data size, are walked on the driver; rows are placed by a join
with that small map and numbered cell by cell, so no task holds a shard.
"""

from __future__ import annotations

import bisect
import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetbook.session import fresh_folder

RING_CELLS = 1 << 16


def _position(label: str) -> int:
    return int.from_bytes(hashlib.blake2b(label.encode(), digest_size=8).digest(), "big") % RING_CELLS


def place_cells(sizes: dict[int, int], shards: int, virtual_nodes: int = 128,
                slack: float = 0.0005) -> dict[int, int]:
    """Map each ring cell to a shard.

    A shard's capacity is the mean load times ``1 + slack``. Cells are placed
    in order of falling size, ties by position; one that fits nowhere goes to
    the least loaded shard, so no load exceeds the capacity by more than the
    largest cell. A larger slack moves fewer keys when shards are added.
    """
    ring = sorted((_position(f"{s}/{v}"), s) for s in range(shards) for v in range(virtual_nodes))
    at = [p for p, _ in ring]
    # clockwise[i]: the different shards in the order in which a walk from node i meets them.
    clockwise = [list(dict.fromkeys(s for _, s in ring))]
    for _, shard in reversed(ring):
        clockwise.append([shard, *(s for s in clockwise[-1] if s != shard)])
    clockwise.reverse()
    capacity = sum(sizes.values()) / shards * (1 + slack)
    load = [0] * shards
    placed = {}
    for cell, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        order = clockwise[bisect.bisect_left(at, cell)]
        shard = next((s for s in order if load[s] + size <= capacity), None)
        if shard is None:
            shard = min(range(shards), key=lambda s: (load[s], s))
        placed[cell] = shard
        load[shard] += size
    return placed


def shard_rows(rows: DataFrame, key: str, size: str, shards: int,
               slack: float = 0.0005) -> DataFrame:
    """Add ``shard`` (int) and ``slot`` (long, gapless from 0 in each shard).

    ``key`` and ``size`` name columns; sizes are whole numbers, NULL counts as
    0. Rows whose key and size are equal share a cell, and a NULL key is a key
    like any other. Slots follow the cell, then the key. Existing columns
    called ``shard`` or ``slot`` are replaced. An empty input gives an empty
    result. ``rows`` should be narrow: it is written once to the checkpoint
    folder, so that the totals and the placement see the same rows.
    """
    spark = rows.sparkSession
    folder = fresh_folder(spark, "shards")
    (rows.drop("shard", "slot")
     .withColumn("_cell", F.pmod(F.xxhash64(key, size), F.lit(RING_CELLS)).cast("int"))
     .write.parquet(folder))
    rows = spark.read.parquet(folder)
    # At most RING_CELLS rows reach the driver.
    cells = rows.groupBy("_cell").agg(F.count(F.lit(1)).alias("n"),
                                      F.coalesce(F.sum(size), F.lit(0)).alias("size")).collect()
    placed = place_cells({r["_cell"]: int(r["size"]) for r in cells}, shards, slack=slack)
    taken = [0] * shards
    table: dict[str, list[int]] = {"_cell": [], "shard": [], "_before": []}
    for r in sorted(cells, key=lambda r: r["_cell"]):
        shard = placed[r["_cell"]]
        for name, value in zip(table, (r["_cell"], shard, taken[shard])):
            table[name].append(value)
        taken[shard] += r["n"]
    where = spark.createDataFrame(pa.table(table, schema=pa.schema(
        [("_cell", pa.int32()), ("shard", pa.int32()), ("_before", pa.int64())])))
    rest = [c for c in rows.columns if c not in ("_cell", key)]
    in_cell = Window.partitionBy("_cell").orderBy(key, *rest)
    return (rows.withColumn("_rank", F.row_number().over(in_cell) - 1)
            .join(F.broadcast(where), "_cell")
            .withColumn("slot", F.col("_before") + F.col("_rank"))
            .drop("_cell", "_before", "_rank"))
