"""Cluster instruments by their standardised daily profile, independent of measurement unit."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.storage import materialize

DAY_QUARTERS = ("night", "morning", "afternoon", "evening")

# Readings whose variance overflows are scaled by this factor first, which leaves z-scores unchanged.
_DOWNSCALE_FACTOR = 2.0**-600


def build_daily_profiles(readings: DataFrame, min_readings: int = 20) -> DataFrame:
    """Return, per series, the z-score of the mean reading in each quarter of the day.

    Series that are too short, constant, or have no readings in some quarter are excluded.
    """

    def z_score_sql(column: str, quarter: int) -> str:
        deviation = f"avg({column}) FILTER (WHERE quarter = {quarter}) - avg({column})"
        return f"try_divide({deviation}, stddev_samp({column}))"

    profile_exprs = (
        f"""IF(stddev_samp(reading) < double('inf'),
            {z_score_sql("reading", quarter)}, {z_score_sql("shrunk", quarter)}) AS {name}"""
        for quarter, name in enumerate(DAY_QUARTERS)
    )
    eligibility_sql = (
        f"count(*) >= {min_readings:d} AND min(reading) < max(reading) AS qualifies"
    )
    return (
        readings.selectExpr(
            "*",
            "hour(timestamp) div 6 AS quarter",
            f"reading * {_DOWNSCALE_FACTOR}D AS shrunk",
        )
        .groupBy("instrument_id")
        .agg(F.expr(eligibility_sql), *map(F.expr, profile_exprs))
        .filter("qualifies")
        .select("instrument_id", *DAY_QUARTERS)
        .dropna()
    )


def cluster_profiles(
    profiles: DataFrame,
    n_clusters: int = 4,
    max_attempts: int = 4,
    target_cost_ratio: float = 0.3,
) -> DataFrame:
    """Add a zero-based ``cluster`` column using k-means.

    K-means can converge to a poor local optimum, so it runs with up to ``max_attempts`` seeds, stopping once
    the lowest training cost is at most ``target_cost_ratio`` of the profiles' total sum of squares.
    """
    points = materialize(profiles).withColumn(
        "features", array_to_vector(F.array(*DAY_QUARTERS))
    )
    (total_ss,) = points.selectExpr(
        " + ".join(f"count(*) * var_pop({name})" for name in DAY_QUARTERS)
    ).first()
    if not total_ss:
        return points.drop("features").withColumn("cluster", F.lit(0))
    models_by_cost = {}
    for seed in range(max_attempts):
        model = KMeans(
            k=n_clusters, seed=seed, maxIter=50, tol=1e-3, predictionCol="cluster"
        ).fit(points)
        models_by_cost[model.summary.trainingCost] = model
        if min(models_by_cost) <= target_cost_ratio * total_ss:
            break
    return models_by_cost[min(models_by_cost)].transform(points).drop("features")
