"""Consolidate overlapping exports from multiple trees into one history, preferring the latest export.

A point is an ``(instrument_id, timestamp)`` pair. When several trees contain a point, the tree whose source
landed last keeps all its records for it, with ties going to the highest ``tree_id``. Records from the other
trees are superseded. Records with an unknown instrument are excluded from conflict resolution and always kept.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.concurrency import side_by_side
from gaugeline.functions.text import UNKNOWN_ID
from gaugeline.operators.cleaning import READING_COLUMNS, select_valid_rows
from gaugeline.operators.joins import join_lookup
from gaugeline.sources.files import FILE_KEYS
from gaugeline.sources.inventory import FileInventory
from gaugeline.sources.sinks import write_parquet
from gaugeline.storage import Folder, materialize

_POINT_KEYS = ["instrument_id", "timestamp"]
_RECORD_COLUMNS = ("tree_id", "record_no", "source_file", *READING_COLUMNS)


class ConsolidationResult(NamedTuple):
    """The output tables: retained records, superseded records and row counts per tree."""

    history: DataFrame
    superseded: DataFrame
    counts: DataFrame


def resolve_conflicts(records: DataFrame) -> DataFrame:
    """Return ``winner``, ``n_superseded`` and ``is_revised`` for each point found in multiple trees.

    A point is revised if any of its values is missing from the winning tree. Records are counted rather
    than collected, so there is no limit on the number of records per point.
    """
    identified_records = records.filter(f"instrument_id != '{UNKNOWN_ID}'")
    value_counts = identified_records.groupBy(
        *_POINT_KEYS, "reading", "landed_at", "tree_id"
    ).count()
    latest_per_value = value_counts.groupBy(*_POINT_KEYS, "reading").agg(
        F.expr("max(struct(landed_at, tree_id, count)) AS holder"),
        F.expr("sum(count) AS n_all"),
    )
    candidate_trees = latest_per_value.groupBy(
        *_POINT_KEYS, "holder.landed_at", "holder.tree_id"
    ).agg(F.expr("sum(holder.count) AS n_own"), F.expr("sum(n_all) AS n_all"))
    winner_expr = "max(struct(landed_at, tree_id, n_own))"
    agg_exprs = (
        f"{winner_expr}.tree_id AS winner",
        f"sum(n_all) - {winner_expr}.n_own AS n_superseded",
        "count(*) > 1 AS is_revised",
    )
    return (
        candidate_trees.groupBy(*_POINT_KEYS)
        .agg(*map(F.expr, agg_exprs))
        .filter("n_superseded > 0")
    )


def consolidate(
    inventory: FileInventory, landing_times: DataFrame, results_dir: str
) -> ConsolidationResult:
    """Merge the source files of all trees and write the consolidated history and its audit tables.

    ``landing_times`` holds the ``landed_at`` time of each ``tree_id`` and ``file_path``.
    ``history`` can be analysed like any readings table. Each record includes the number of records it
    superseded and whether a value was lost as a result. ``superseded`` gives the winning tree in ``replaced_by``.
    Any existing history is moved aside first and the new one is written last, so a history never exists
    without its matching audit tables.
    """
    spark = landing_times.sparkSession
    chosen_files = inventory.verdicts.filter("is_chosen").select(*FILE_KEYS)
    file_times = landing_times.select(*FILE_KEYS, "landed_at").join(
        chosen_files, list(FILE_KEYS)
    )
    readings = join_lookup(
        select_valid_rows(inventory.chosen_rows(), [*FILE_KEYS, "record_no"]),
        file_times,
        FILE_KEYS,
    )
    records = materialize(readings.withColumnRenamed("file_path", "source_file"))
    with_winners = join_lookup(
        records, resolve_conflicts(records), _POINT_KEYS
    ).withColumn("stays", F.expr("coalesce(winner = tree_id, true)"))
    resolved = materialize(
        with_winners.fillna({"n_superseded": 0, "is_revised": False})
    )

    outcome_counts = resolved.groupBy("tree_id").agg(
        F.expr("count_if(NOT stays) AS rows_superseded"),
        F.expr("count_if(stays) AS rows_staying"),
    )
    tree_counts = (
        inventory.choices.join(outcome_counts, "tree_id", "left")
        .fillna(0)
        .selectExpr(
            "tree_id",
            "source_file",
            "n_rows AS rows_in",
            "n_rows - rows_superseded - rows_staying AS rows_unusable",
            "rows_superseded",
            "rows_staying",
        )
    )
    superseded_records = resolved.filter("NOT stays").selectExpr(
        *_RECORD_COLUMNS, "winner AS replaced_by"
    )
    Folder(spark, results_dir).vacate("history")
    superseded, counts = side_by_side(
        spark,
        lambda: write_parquet(superseded_records, results_dir, "superseded"),
        lambda: write_parquet(tree_counts, results_dir, "counts"),
    )
    retained_records = resolved.filter("stays").select(
        *_RECORD_COLUMNS, "n_superseded", "is_revised"
    )
    return ConsolidationResult(
        write_parquet(retained_records, results_dir, "history"), superseded, counts
    )
