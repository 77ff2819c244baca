"""Assign documents to shards balanced by bytes, tokens and rows, using vector bin packing.

Identical texts form a group, whose demand is a vector of those three totals. Each group goes to the shard that
maximizes the dot product of its demand and the shard's residual capacity, with large groups placed first.
Groups are never split: one that exceeds a shard's byte capacity gets a dedicated shard, and the remaining
groups are balanced across the other shards.

Bin packing is inherently sequential, so groups are bucketed into tiers by size, and each tier is
hash-partitioned into lanes of bounded size. A tier's lanes are packed in parallel, each into its share of the
capacity left by the tiers of larger groups. Only shard loads are collected to the driver.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from gaugeline.llm.corpus import WORD
from gaugeline.operators.ordering import with_position, write_sorted
from gaugeline.storage import materialize, new_scratch_path, create_local_df

ROW_OVERHEAD_BYTES = 8

_DIMENSIONS = ("n_bytes", "n_tokens", "n_rows")
_TIER_RATIO = 256
# Groups larger than this fraction of a lane's bin are placed first.
_LARGE_GROUP_FRACTION = 0.25
_STRIPE_ROWS = 64
_PLACEMENT_SCHEMA = """tier int, lane bigint, first bigint, n_bytes bigint, n_tokens bigint, n_rows bigint,
    shard int, lane_slot bigint"""


def pack_bins(demands: np.ndarray, capacities: np.ndarray) -> np.ndarray:
    """Return a bin index for each row of ``demands``, assigned in order using the dot-product heuristic.

    The first dimension takes priority: only bins with enough capacity in it are candidates. If none fits, the
    bin with the most remaining capacity is used. Ties go to the lowest bin index.
    """
    residual = capacities.copy()
    free_space = residual[:, 0]
    bins = np.empty(len(demands), np.int32)
    for i, demand in enumerate(demands):
        best_bin = np.where(
            free_space >= demand[0], residual @ demand, -np.inf
        ).argmax()
        bins[i] = best_bin = (
            best_bin if free_space[best_bin] >= demand[0] else free_space.argmax()
        )
        residual[best_bin] -= demand
    return bins


def _placement_order(demands: np.ndarray, n_bins: int) -> np.ndarray:
    """Return indices that reorder shuffled ``demands``, biasing larger demands towards the front.

    A strictly descending sort would place all long texts before the short ones. Bins can only balance
    bytes against rows while the two remain interleaved.
    """
    relative_size = (demands / np.maximum(demands.sum(axis=0), 1e-300)).max(
        axis=1
    ) * n_bins
    position_scale = np.maximum(1 - relative_size / _LARGE_GROUP_FRACTION, 0)
    return np.lexsort((-relative_size, np.arange(len(demands)) * position_scale))


def _pack_lane(
    capacity: np.ndarray, residual: np.ndarray, groups: pa.Table
) -> pa.Table:
    """Assign one lane's groups to shards, with 0-based row offsets within each shard."""
    groups = groups.sort_by("first")
    demands = (
        np.column_stack([groups[name].to_numpy() for name in _DIMENSIONS]) / capacity
    )
    order = _placement_order(demands, len(residual))
    groups, demands = groups.take(order), demands[order]
    available = np.maximum(residual, 1e-12)
    # Scale capacity by the lane's share of bytes, so it also corrects token and row skew from earlier tiers.
    shards = pack_bins(demands, available * demands[:, 0].sum() / available[:, 0].sum())
    row_counts = groups["n_rows"].to_numpy()
    slots = np.empty_like(row_counts)
    for shard in np.unique(shards):
        in_shard = shards == shard
        slots[in_shard] = np.cumsum(row_counts[in_shard]) - row_counts[in_shard]
    return groups.append_column("shard", pa.array(shards)).append_column(
        "lane_slot", pa.array(slots)
    )


def _aggregate_groups(df: DataFrame) -> DataFrame:
    """Return one row per group of identical texts, with its ``first`` position and its demand."""
    demand_exprs = (
        "sum(size) AS n_bytes",
        "sum(n_tokens) AS n_tokens",
        "count(*) AS n_rows",
    )
    groups = df.groupBy("text_digest").agg(
        F.min("position").alias("first"), *map(F.expr, demand_exprs)
    )
    return groups.drop("text_digest")


def _find_oversized_groups(
    groups: DataFrame, total_bytes: int, n_shards: int
) -> list[Row]:
    """Return the groups, largest first, that exceed the average shard size once larger groups are excluded."""
    oversized = []
    for group in groups.orderBy(F.desc("n_bytes"), "first").take(n_shards - 1):
        if group.n_bytes * (n_shards - len(oversized)) <= total_bytes:
            break
        oversized.append(group)
        total_bytes -= group.n_bytes
    return oversized


def _assign_groups_to_shards(
    groups: DataFrame, capacity: np.ndarray, n_shards: int, lane_groups: int
) -> DataFrame:
    """Assign each group a ``shard`` and the ``slot`` of its first row."""
    fractions_sql = ", ".join(
        f"{name} / {limit:f}D" for name, limit in zip(_DIMENSIONS, capacity)
    )
    groups = groups.withColumn(
        "tier", F.expr(f"int(-log({_TIER_RATIO}, least(greatest({fractions_sql}), 1)))")
    )
    residual = np.ones((n_shards, len(_DIMENSIONS)))
    tier_placements = []
    for tier, n_groups in sorted(groups.groupBy("tier").count().collect()) or [(0, 1)]:
        lane_expr = (
            f"pmod(xxhash64(first), {math.ceil(n_groups / lane_groups)}) AS lane"
        )
        lanes = groups.filter(f"tier = {tier}").selectExpr(
            "tier", lane_expr, "first", *_DIMENSIONS
        )
        pack_lane = partial(_pack_lane, capacity, residual.copy())
        placements = materialize(
            lanes.groupBy("lane").applyInArrow(
                lambda table: pack_lane(table), _PLACEMENT_SCHEMA
            )
        )
        for shard, *load in placements.groupBy("shard").sum(*_DIMENSIONS).collect():
            residual[shard] -= load / capacity
        tier_placements.append(placements)
    placements = reduce(DataFrame.unionByName, tier_placements)
    shard_window = Window.partitionBy("shard").orderBy("tier", "lane")
    lane_offsets = (
        placements.groupBy("shard", "tier", "lane")
        .agg(F.sum("n_rows").alias("n"))
        .select(
            "shard",
            "tier",
            "lane",
            (F.sum("n").over(shard_window) - F.col("n")).alias("lane_start"),
        )
    )
    return placements.join(lane_offsets, ["shard", "tier", "lane"]).selectExpr(
        "first", "first + n_rows - 1 AS last", "shard", "lane_start + lane_slot AS slot"
    )


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    token_count_expr: str = f"regexp_count(text, {WORD})",
    lane_groups: int = 2**15,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``n_tokens``, ``text_crc32``, ``shard`` and ``slot`` for each row.

    ``size`` is the text's UTF-8 byte length plus ``ROW_OVERHEAD_BYTES``. ``token_count_expr`` is a SQL
    expression over ``text`` that counts words by default. Shards are balanced by bytes first, then by tokens
    and rows as far as possible. Slots are 0-based and contiguous per shard, ordered by ``doc_id`` within a group.

    Identical texts always share a shard. A group or single text that exceeds a shard's byte capacity gets a
    dedicated shard, numbered after the shared ones. Null text is treated as empty, and each duplicate row gets
    its own slot. The result does not depend on how ``docs`` is partitioned.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    doc_stats = materialize(
        docs.selectExpr(
            "CAST(doc_id AS BIGINT)", "coalesce(text, '') AS text"
        ).selectExpr(
            "doc_id",
            f"octet_length(text) + {ROW_OVERHEAD_BYTES}L AS size",
            f"coalesce(CAST({token_count_expr} AS BIGINT), 0) AS n_tokens",
            "crc32(text) AS text_crc32",
            "unhex(md5(text)) AS text_digest",
        )
    )
    sorted_df = with_position(
        write_sorted(
            doc_stats, ["text_digest", "doc_id"], new_scratch_path(docs.sparkSession)
        )
    )
    groups = materialize(_aggregate_groups(sorted_df))
    totals = groups.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in _DIMENSIONS)
    ).first()
    oversized = _find_oversized_groups(groups, totals.n_bytes, n_shards)
    n_shared = n_shards - len(oversized)
    remaining = [
        totals[name] - sum(group[name] for group in oversized) or 1
        for name in _DIMENSIONS
    ]
    regular_groups = groups.filter(
        ~F.col("first").isin([group.first for group in oversized])
    )
    dedicated = [
        (group.first, group.first + group.n_rows - 1, n, 0)
        for n, group in enumerate(oversized, n_shared)
    ]
    placements = _assign_groups_to_shards(
        regular_groups, np.array(remaining) / n_shared, n_shared, lane_groups
    ).unionByName(
        create_local_df(
            docs.sparkSession,
            dedicated,
            "first bigint, last bigint, shard int, slot bigint",
        )
    )
    # Each group is a range of positions. Bin the range join into short stripes to spread a hot group across tasks.
    stripes_expr = (
        f"explode(sequence(first DIV {_STRIPE_ROWS}, last DIV {_STRIPE_ROWS}))"
    )
    return (
        sorted_df.withColumn("stripe", F.expr(f"position DIV {_STRIPE_ROWS}"))
        .join(placements.withColumn("stripe", F.expr(stripes_expr)), "stripe")
        .filter("position BETWEEN first AND last")
        .selectExpr(
            "doc_id",
            "size",
            "n_tokens",
            "text_crc32",
            "shard",
            "slot + position - first AS slot",
        )
    )
