"""Top-N selection and row numbering that avoid moving a whole table or group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.operators.joins import join_lookup
from gaugeline.storage import Folder, new_scratch_path, create_local_df


def top_n_per_group(
    df: DataFrame,
    by: Sequence[str | Column],
    order_by: Sequence[str | Column],
    limit: int | Column,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based ``position``.

    Spark applies a constant limit per partition before the shuffle. This holds for any limit when
    ungrouped and, by default, for limits of up to 1,000 when grouped.
    """
    if not by:
        df = df.orderBy(*order_by).limit(limit)
    ranked_df = df.withColumn(
        "position", F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked_df.filter(ranked_df["position"] <= limit)


def write_sorted(df: DataFrame, order_by: Sequence[str], path: str) -> DataFrame:
    """Write Parquet files that are globally sorted in file name order, and read them back."""
    # Break ties by partition id, so that many equal rows can span several files. The id is stable on retry.
    salted_df = df.withColumn("spread", F.spark_partition_id())
    salted_df.orderBy(*order_by, "spread").drop("spread").write.parquet(path)
    Folder(df.sparkSession, path).name_parts_in_order()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_position(sorted_df: DataFrame) -> DataFrame:
    """Add a 1-based global ``position`` to the output of ``write_sorted``, without shuffling its rows.

    A row's position is its index within its file plus the row count of all preceding files. Only one
    count per file is collected and broadcast.
    """
    indexed_df = sorted_df.select("*", "_metadata.file_name", "_metadata.row_index")
    file_row_counts = sorted(indexed_df.groupBy("file_name").count().collect())
    file_offsets = zip(
        (name for name, _ in file_row_counts),
        accumulate((n for _, n in file_row_counts), initial=1),
    )
    offsets_df = create_local_df(
        sorted_df.sparkSession,
        list(file_offsets),
        "file_name string, file_start bigint",
    )
    return indexed_df.join(F.broadcast(offsets_df), "file_name").select(
        *sorted_df.columns, F.expr("file_start + row_index AS position")
    )


def with_position_in_group(
    numbered_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based position within each group. ``keys`` must be a prefix of the ``position`` sort order."""
    group_starts = numbered_df.groupBy(*keys).agg(
        F.min("position").alias("group_start")
    )
    return (
        join_lookup(numbered_df, group_starts, keys)
        .withColumn(output_col, F.expr("position - group_start + 1"))
        .drop("group_start")
    )


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the exact median of ``value_col`` per group, for groups too large for one task."""
    sort_cols = [*keys, value_col]
    sorted_df = write_sorted(
        df.select(*sort_cols), sort_cols, new_scratch_path(df.sparkSession)
    )
    numbered_df = with_position(sorted_df)
    midpoints = numbered_df.groupBy(*keys).agg(
        F.expr("(min(position) + max(position)) / 2 AS middle")
    )
    return (
        join_lookup(numbered_df, midpoints, keys)
        .filter("abs(position - middle) < 1")
        .groupBy(*keys)
        .agg(F.avg(value_col).alias(output_col))
    )
