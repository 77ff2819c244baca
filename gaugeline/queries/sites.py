"""Site-level queries over the typed feed joined to the ``instruments`` lookup table."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.models.site_patterns import find_pattern_breaks
from gaugeline.operators import sites
from gaugeline.operators.buckets import resample
from gaugeline.queries.inputs import load_feed, load_scored_feed
from gaugeline.sources.tables import load_table


def _load_scores_with_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return sites.with_site(
        load_scored_feed(spark, data_dir), load_table(spark, data_dir, "instruments")
    )


def site_anomaly_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the buckets with site-wide anomalies, which are unlikely to be caused by a single sensor."""
    return sites.find_site_anomalies(_load_scores_with_site(spark, data_dir))


def site_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise instrument correlations within each site to find redundant or diverging sensors."""
    instruments_df = load_table(spark, data_dir, "instruments")
    return sites.correlate_within_sites(
        sites.with_site(resample(load_feed(spark, data_dir)), instruments_df)
    )


def co_anomaly_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the instruments whose anomalies repeatedly co-occur, to identify common causes."""
    return sites.find_co_anomaly_groups(_load_scores_with_site(spark, data_dir))


def site_pattern_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each site's multivariate anomalies: unusual buckets in which no individual series is flagged."""
    return find_pattern_breaks(_load_scores_with_site(spark, data_dir))
