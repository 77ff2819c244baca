"""Find correlations and co-occurring anomalies among instruments at the same site."""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.timeline import epoch_micros
from gaugeline.operators.baseline import FEWEST_SHARED_BUCKETS, FLAT_SPAN
from gaugeline.operators.components import connected_components
from gaugeline.operators.joins import join_lookup, salted_join
from gaugeline.operators.scoring import is_flagged
from gaugeline.operators.tiles import Tile, map_tiles
from gaugeline.parameters import DEFAULTS
from gaugeline.storage import materialize

# If centring shrinks a sum of squares below this fraction, cancellation has cost too much precision.
_CONDITIONING_THRESHOLD = 1e-4
# Approximate batch size, in matrix cells, for pairs that are correlated directly.
_MAX_DIRECT_CELLS = 2**19


def with_site(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add each instrument's ``site`` (the minimum if it has several) and drop rows without one."""
    sites_df = (
        instruments.where("site IS NOT NULL")
        .groupBy("instrument_id")
        .agg(F.expr("min(site) AS site"))
    )
    return df.join(sites_df, "instrument_id")


def find_site_anomalies(
    scored_df: DataFrame, threshold: float = DEFAULTS.anomaly_z
) -> DataFrame:
    """Return the buckets in which a site has flagged instruments.

    A bucket is ``site_wide`` if at least two, and at least half, of the scored instruments are flagged.
    """
    return (
        scored_df.where("NOT is_warmup")
        .groupBy("site", "timestamp")
        .agg(
            F.expr("count(*) AS n_scored"),
            F.count_if(is_flagged(threshold)).alias("n_flagged"),
            F.expr("max(abs(robust_z)) AS peak_abs_z"),
        )
        .where("n_flagged > 0")
        .withColumn("site_wide", F.expr("n_flagged >= 2 AND 2 * n_flagged >= n_scored"))
    )


def _correlate_pairs(pairs: np.ndarray) -> np.ndarray:
    """Correlate two matrices row by row over columns present in both; NaN if either is constant there."""
    pairs = np.where(np.isnan(pairs).any(axis=0), np.nan, pairs)
    both_vary = (np.nanmax(pairs, axis=2) - np.nanmin(pairs, axis=2) > FLAT_SPAN).all(
        axis=0
    )
    scaled = np.ldexp(
        pairs, -np.frexp(np.nanmax(np.abs(pairs), axis=2, keepdims=True))[1]
    )
    x, y = np.nan_to_num(scaled - np.nanmean(scaled, axis=2, keepdims=True))
    return np.where(
        both_vary,
        (x * y).sum(axis=1) / np.linalg.norm(x, axis=1) / np.linalg.norm(y, axis=1),
        np.nan,
    )


def _correlate_tile(tile: Tile) -> pa.Table:
    """Compute a tile's correlations with matrix products, recomputing ill-conditioned pairs directly."""
    means = tile.matrix(
        tile.rows["means"].combine_chunks().flatten().to_numpy(), absent=np.nan
    )
    present = (~np.isnan(means)).astype(float)
    centred = np.where(present, means - np.nanmean(means, axis=1, keepdims=True), 0)
    x = centred[tile.low]
    y = centred[tile.high].T
    has_x = present[tile.low]
    has_y = present[tile.high].T

    n = has_x @ has_y
    sum_x = x @ has_y
    sum_y = has_x @ y
    raw_xx, raw_yy = x**2 @ has_y, has_x @ y**2
    xx = raw_xx - sum_x**2 / n
    yy = raw_yy - sum_y**2 / n
    correlation = (x @ y - sum_x * sum_y / n) / np.sqrt(xx) / np.sqrt(yy)

    pair_mask = tile.is_own_pair & (n >= FEWEST_SHARED_BUCKETS)
    varies = np.nanmax(means, axis=1) - np.nanmin(means, axis=1) > FLAT_SPAN
    both_vary = varies[tile.low, None] & varies[tile.high]
    noise_floor = n * FLAT_SPAN**2
    is_stable = (xx > _CONDITIONING_THRESHOLD * raw_xx + noise_floor) & (
        yy > _CONDITIONING_THRESHOLD * raw_yy + noise_floor
    )
    correlation[~both_vary] = np.nan
    unstable_pairs = np.argwhere(pair_mask & both_vary & ~is_stable)
    for batch in np.array_split(
        unstable_pairs, len(unstable_pairs) * means.shape[1] // _MAX_DIRECT_CELLS + 1
    ):
        i, j = batch.T
        correlation[i, j] = _correlate_pairs(
            means[np.stack([tile.low[i], tile.high[j]])]
        )

    row_idx, col_idx = np.nonzero(pair_mask)
    idx_a, idx_b = np.sort([tile.low[row_idx], tile.high[col_idx]], axis=0)
    return pa.table(
        {
            "instrument_a": tile.rows["instrument_id"].take(idx_a),
            "instrument_b": tile.rows["instrument_id"].take(idx_b),
            "site": tile.rows["site"].take(idx_a),
            "n_shared": n[pair_mask].astype(np.int64),
            "correlation": pa.array(
                correlation[pair_mask].clip(-1, 1), from_pandas=True
            ),
        }
    )


def correlate_within_sites(
    buckets: DataFrame, series_per_block: int = 512
) -> DataFrame:
    """Correlate the bucket means of each pair of instruments that share a site and enough buckets."""
    series_df = (
        buckets.withColumn("slot", F.expr(epoch_micros("timestamp")))
        .groupBy("site", "instrument_id")
        .agg(F.expr("collect_list(struct(slot, mean)) AS buckets"))
        .selectExpr(
            "site", "instrument_id", "buckets.slot AS slots", "buckets.mean AS means"
        )
    )
    schema = "instrument_a string, instrument_b string, site string, n_shared bigint, correlation double"
    return map_tiles(materialize(series_df), series_per_block, _correlate_tile, schema)


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of an adjacency matrix with the smallest node index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = np.array([node] if roots[node] < 0 else [], dtype=int)
        while len(frontier):
            roots[frontier] = node
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _link_tile(tile: Tile, fewest_shared: int) -> pa.Table:
    """Reduce a tile's edges to one row per linked pattern: its degree and its component's smallest id."""
    flagged = tile.matrix(1.0, absent=np.float32(0))
    adjacency = np.zeros((len(flagged), len(flagged)), dtype=bool)
    n_shared = flagged[tile.low] @ flagged[tile.high].T
    is_own_pair = tile.is_own_pair
    if tile.rows["site"][0]["slot"].is_valid:
        # A pair can appear in the partitions of several shared buckets, so count it only in the first.
        lengths = pc.list_value_length(tile.rows["slots"]).to_numpy()
        partition_slot_idx = np.repeat(
            np.cumsum(lengths) - lengths + tile.rows["place"].to_numpy(), lengths
        )
        earlier_flags = tile.matrix(
            np.arange(lengths.sum()) < partition_slot_idx, absent=np.float32(0)
        )
        is_own_pair = is_own_pair & (
            earlier_flags[tile.low] @ earlier_flags[tile.high].T == 0
        )
    adjacency[np.ix_(tile.low, tile.high)] = is_own_pair & (n_shared >= fewest_shared)
    adjacency |= adjacency.T
    ids = tile.rows["instrument_id"]
    degrees = adjacency @ tile.rows["n_alike"].to_numpy()
    links = pa.table(
        {
            "node": ids,
            "parent": ids.take(_label_components(adjacency)),
            "n_links": degrees,
        }
    )
    return links.filter(degrees > 0)


def _partition_by_flagged_bucket(
    patterns_df: DataFrame, fewest_shared: int, series_per_block: int
) -> DataFrame:
    """Partition multi-block sites by flagged bucket, so only patterns that share a bucket are compared.

    Uses prefix filtering: a pattern's last ``fewest_shared - 1`` buckets are skipped, as none can be the
    first shared bucket of a linked pair. Its ``slots`` are sorted by ascending frequency within the site,
    so a site-wide anomaly sorts last and generates no candidate pairs.
    """
    large_sites_df = (
        patterns_df.groupBy("site").count().where(f"count > {series_per_block:d}")
    )
    with_counts_df = materialize(join_lookup(patterns_df, large_sites_df, ["site"]))
    small_sites_df = with_counts_df.where("count IS NULL").selectExpr(
        "* EXCEPT (count)", "0 AS place", "bigint(NULL) AS slot"
    )
    flags_df = with_counts_df.where("count IS NOT NULL").selectExpr(
        "* EXCEPT (count, slots)", "explode(slots) AS slot"
    )
    prefixes_df = (
        join_lookup(
            flags_df, flags_df.groupBy("site", "slot").count(), ["site", "slot"]
        )
        .groupBy("site", "instrument_id", "n_alike")
        .agg(F.expr("sort_array(collect_list(struct(count, slot))).slot AS slots"))
        .selectExpr(
            "*",
            f"posexplode(slice(slots, 1, size(slots) - {fewest_shared - 1:d})) AS (place, slot)",
        )
    )
    return small_sites_df.unionByName(prefixes_df).selectExpr(
        "struct(site, slot) AS site", "* EXCEPT (site, slot)"
    )


def find_co_anomaly_groups(
    scored_df: DataFrame,
    threshold: float = DEFAULTS.anomaly_z,
    fewest_shared: int = 2,
    series_per_block: int = 1024,
) -> DataFrame:
    """Group each site's instruments into connected components by co-occurring anomalies.

    Two instruments are linked if they share at least ``fewest_shared`` flagged buckets. Instruments with
    identical flagged buckets are deduplicated into one pattern, and each tile emits a spanning forest and
    node degrees instead of its edges, so no step produces a row per pair.
    """
    flagged_slot = F.when(is_flagged(threshold), F.expr(epoch_micros("timestamp")))
    instruments_df = materialize(
        scored_df.groupBy("site", "instrument_id").agg(
            F.sort_array(F.collect_list(flagged_slot)).alias("slots")
        )
    )
    patterns_df = (
        instruments_df.where(f"size(slots) >= {fewest_shared:d}")
        .groupBy("site", "slots")
        .agg(
            F.expr("min(instrument_id) AS instrument_id"), F.expr("count(*) AS n_alike")
        )
    )
    link_fn = partial(_link_tile, fewest_shared=fewest_shared)
    candidates_df = _partition_by_flagged_bucket(
        patterns_df, fewest_shared, series_per_block
    )
    links_df = materialize(
        map_tiles(
            candidates_df,
            series_per_block,
            link_fn,
            "node string, parent string, n_links bigint",
        )
    )
    pattern_groups_df = (
        patterns_df.withColumnRenamed("instrument_id", "node")
        .join(
            links_df.groupBy("node").agg(F.expr("sum(n_links) AS n_links")),
            "node",
            "left",
        )
        .join(connected_components(links_df), "node", "left")
        .selectExpr(
            "site",
            "slots",
            "coalesce(parent, node) AS group_id",
            "coalesce(n_links, 0) + n_alike - 1 AS n_links",
        )
    )
    instrument_groups_df = materialize(
        salted_join(instruments_df, pattern_groups_df, ["site", "slots"]).selectExpr(
            "instrument_id",
            "site",
            "coalesce(group_id, instrument_id) AS group_id",
            "n_links",
        )
    )
    group_sizes_df = instrument_groups_df.groupBy("group_id").agg(
        F.expr("count(*) AS group_size")
    )
    return salted_join(instrument_groups_df, group_sizes_df, ["group_id"]).selectExpr(
        "instrument_id",
        "site",
        "group_id",
        "group_size",
        "coalesce(n_links, 0) AS n_links",
    )
