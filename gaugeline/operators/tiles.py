"""Pairwise comparison of a site's series using blocked matrix products.

A site's series are hashed into blocks, and each task processes one tile: a pair of blocks, or a block
paired with itself. Tile size is bounded regardless of site size, and nothing is shuffled per pair of series.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.joins import salted_join

# Approximate maximum number of cells in a block's matrix of series by bucket starts.
_BLOCK_CELLS = 2**21


class Tile(NamedTuple):
    """The rows of one tile in id order, and a mask of the pairs assigned to this tile."""

    rows: pa.Table
    low: np.ndarray
    high: np.ndarray
    is_own_pair: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Tile":
        """Build a tile from an Arrow table; ``low`` and ``high`` are the row indices of its two blocks."""
        rows = table.sort_by("instrument_id")
        low_block = rows["low_block"][0].as_py()
        high_block = rows["high_block"][0].as_py()
        low, high = (
            np.flatnonzero(rows["block"].to_numpy() == block)
            for block in (low_block, high_block)
        )
        return cls(rows, low, high, (low[:, None] < high) | (low_block != high_block))

    def matrix(self, values: np.ndarray | float, absent: float) -> np.ndarray:
        """Pivot ``values``, one per slot of each row, into a dense matrix of series by bucket starts."""
        slots = self.rows["slots"].combine_chunks()
        unique_slots, col_idx = np.unique(
            slots.flatten().to_numpy(), return_inverse=True
        )
        matrix = np.full((len(slots), len(unique_slots)), absent)
        matrix[pc.list_parent_indices(slots).to_numpy(), col_idx] = values
        return matrix


def map_tiles(
    series_df: DataFrame,
    series_per_block: int,
    compare_fn: Callable[[Tile], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare_fn`` to every tile. Requires ``site``, ``instrument_id`` and ``slots`` columns."""

    def process_tile(table: pa.Table) -> pa.Table:
        with np.errstate(all="ignore"):
            return compare_fn(Tile.of(table))

    blocks_by_series = f"count_if(place = 0) / {series_per_block:d}"
    blocks_by_cells = (
        f"count_if(place = 0) * approx_count_distinct(slot) / {_BLOCK_CELLS}"
    )
    block_counts_df = (
        series_df.selectExpr("site", "posexplode(slots) AS (place, slot)")
        .groupBy("site")
        .agg(
            F.expr(
                f"int(ceil(greatest({blocks_by_series}, {blocks_by_cells}))) AS n_blocks"
            )
        )
    )
    return (
        salted_join(series_df, block_counts_df, ["site"])
        .selectExpr(
            "*",
            "pmod(hash(instrument_id), n_blocks) AS block",
            "explode(sequence(0, n_blocks - 1)) AS partner",
        )
        .selectExpr(
            "*",
            "least(block, partner) AS low_block",
            "greatest(block, partner) AS high_block",
        )
        .drop("n_blocks", "partner")
        .groupBy("site", "low_block", "high_block")
        .applyInArrow(process_tile, schema)
    )
