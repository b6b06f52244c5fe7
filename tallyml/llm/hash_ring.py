"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many virtual nodes on a ring; a key belongs to the next node clockwise.  A
shard takes at most its capacity: keys that find it full go on clockwise to the next shard
with room.  With capacities that add up to the number of rows, the shards' row counts differ
by one at most, and only the overflow (a few per cent) leaves its home shard.

The ring is cut into a fixed number of slices.  One grouped count gives the rows of each
slice; the walk around the ring works on these counts, so its cost does not depend on the
number of rows.  It yields, per slice, which range of ranks goes to which shard; the rows
then find their shard by their rank within their slice.  All row work is DataFrame code.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyml.llm.common import column, own_name

SLICE_BITS = 16
SLICES = 1 << SLICE_BITS
VIRTUAL_NODES = 256

RESULTS = ("shard", "slot", "home_shard")
PLAN_SCHEMA = ("__piece int, __first_rank long, __end_rank long, __shard int, __first_slot long, "
               "__home_shard int")


def ring_nodes(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """(slice, shard) of every virtual node in ring order."""
    nodes = []
    for shard in range(shards):
        for copy in range(virtual_nodes):
            digest = hashlib.blake2b(f"{shard}/{copy}".encode(), digest_size=8).digest()
            nodes.append((int.from_bytes(digest, "big") % SLICES, shard))
    return sorted(nodes)


def walk_ring(counts: Mapping[int, int], shards: int, slack: float = 0.0,
              virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int, int, int, int, int]]:
    """Deal the rows of every slice to shards; the result has the fields of ``PLAN_SCHEMA``.

    ``slack`` 0 shares the rows out exactly; 0.1 lets a shard hold a tenth more than its
    share, which moves fewer rows.  Shards first take the rows of their own arcs, in ring
    order; then what is left over continues clockwise.
    """
    total = sum(counts.values())
    if slack:
        room = [-(-int(total * (1 + slack)) // shards) + 1] * shards
    else:
        room = [total // shards + (s < total % shards) for s in range(shards)]
    nodes = ring_nodes(shards, virtual_nodes)
    filled = [0] * shards
    plan, overflow = [], []
    node = 0
    for piece in sorted(counts):
        while node < len(nodes) and nodes[node][0] < piece:
            node += 1
        at = node % len(nodes)
        home = nodes[at][1]
        taken = min(counts[piece], room[home] - filled[home])
        if taken:
            plan.append((piece, 0, taken, home, filled[home], home))
            filled[home] += taken
        if taken < counts[piece]:
            overflow.append((piece, taken, counts[piece], at, home))
    for piece, rank, end, at, home in overflow:
        while rank < end:
            shard = nodes[at][1]
            taken = min(end - rank, room[shard] - filled[shard])
            if taken:
                plan.append((piece, rank, rank + taken, shard, filled[shard], home))
                filled[shard] += taken
                rank += taken
            at = (at + 1) % len(nodes)
    return plan


def assign_shards(rows: DataFrame, key: str, shards: int, slack: float = 0.0) -> DataFrame:
    """Return ``rows`` with ``shard``, ``slot`` (gapless from 0 in each shard) and ``home_shard``.

    A null key is a key like any other.  Rows that share a key share a slice and are told
    apart by their other columns; fully identical rows get slots of their own.  An empty
    table gives an empty result.  Columns of ``rows`` that have the name of an added one are
    replaced; the key must not be among them.
    """
    own_name(key, RESULTS)
    placed = rows.withColumn(
        "__slice", F.shiftrightunsigned(F.xxhash64(column(key)), 64 - SLICE_BITS).cast("int"))
    counts = {r[0]: r[1] for r in placed.groupBy("__slice").count().collect()}
    plan = rows.sparkSession.createDataFrame(walk_ring(counts, shards, slack), PLAN_SCHEMA)
    order = [column(key), *[column(c) for c in rows.columns if c != key]]
    ranked = placed.withColumn(
        "__rank", F.row_number().over(Window.partitionBy("__slice").orderBy(*order)) - 1)
    # the plan has at most one row per slice and a few more, whatever the table's size
    found = ranked.join(F.broadcast(plan), (F.col("__slice") == F.col("__piece"))
                        & (F.col("__rank") >= F.col("__first_rank"))
                        & (F.col("__rank") < F.col("__end_rank")))
    slot = F.col("__first_slot") + F.col("__rank") - F.col("__first_rank")
    return found.select(*[column(c) for c in rows.columns if c.lower() not in RESULTS],
                        F.col("__shard").alias("shard"), slot.alias("slot"),
                        F.col("__home_shard").alias("home_shard"))
