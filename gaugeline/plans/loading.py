"""Load cleaned rows into typed tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gaugeline.operators.cleaning import (
    select_rejected_rows,
    validate_rows,
    select_valid_rows,
)
from gaugeline.operators.joins import join_lookup
from gaugeline.operators.layout_inference import (
    build_layout_declarations,
    infer_layouts,
)
from gaugeline.operators.quality import (
    ROW_COUNTS,
    counts_of,
    layout_counts,
    layout_usage,
)
from gaugeline.sources.inventory import FileInventory
from gaugeline.sources.sinks import write_parquet
from gaugeline.sources.versioned import VersionedTable

logger = logging.getLogger(__name__)


def write_clean(
    raw: DataFrame, results_dir: str, keep: Sequence[str] = ()
) -> tuple[DataFrame, dict[str, int]]:
    """Write the valid rows to ``clean``; return that table and the row counts observed in the same pass."""
    observation = Observation()
    validated = validate_rows(raw).observe(observation, *counts_of(ROW_COUNTS))
    clean = write_parquet(select_valid_rows(validated, keep), results_dir, "clean")
    logger.info("cleaned rows into %s: %s", results_dir, observation.get)
    return clean, observation.get


def write_quarantine(
    raw: DataFrame, results_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Write and return the ``quarantine`` table of rejected rows, with raw values and rejection reasons."""
    return write_parquet(
        select_rejected_rows(validate_rows(raw), keep), results_dir, "quarantine"
    )


def reparse_timestamps(
    raw: DataFrame, layouts: Sequence[str], results_dir: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Parse timestamps, trying the declared ``layouts`` first, and report the differences from default parsing.

    Writes and returns the ``times`` table. Also writes a ``layouts`` table with the number of timestamps
    that each layout parsed, recovered and changed.
    """
    validated = validate_rows(raw, layouts=layouts)
    change_exprs = (
        ("layout_no", "time_change")
        if layouts
        else ("int(NULL) AS layout_no", "'same' AS time_change")
    )
    times = write_parquet(
        validated.selectExpr(
            *keep, *change_exprs, "timestamp", "time_status", "is_usable"
        ),
        results_dir,
        "times",
    )
    counts = times.agg(*counts_of({"rows_in": "true"} | layout_counts(layouts)))
    write_parquet(
        counts.selectExpr(f"inline({layout_usage(layouts)})"), results_dir, "layouts"
    )
    return times


def write_inferred_layouts(
    raw: DataFrame, sender_col: str, results_dir: str
) -> DataFrame:
    """Write and return the ``inferred`` layouts, and write each sender's layout list to ``declarations``."""
    inferred = write_parquet(infer_layouts(raw, sender_col), results_dir, "inferred")
    write_parquet(
        build_layout_declarations(inferred, sender_col), results_dir, "declarations"
    )
    return inferred


class TreeStore:
    """A single table of clean readings from multiple trees, each of which can be reloaded independently.

    Partitioning by tree would create millions of small files. Instead, each load adds one directory, and a
    ledger, committed last, maps each tree to the load that holds its current rows.
    """

    _ROWS = """load_no bigint, tree_id bigint, record_no bigint, source_file string,
        timestamp timestamp_ntz, instrument_id string, reading double"""
    _LEDGER = """tree_id bigint, load_no bigint,
        rows_in bigint, rows_analyzed bigint, rows_unusable bigint"""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._ledger = VersionedTable(
            spark, f"{folder}/ledger", self._LEDGER, ["tree_id"]
        )

    def load(self, inventory: FileInventory) -> None:
        """Replace the rows of every tree in the inventory, including trees that no longer have valid rows."""
        load_no = len(self._ledger.versions())
        validated = inventory.chosen_rows().selectExpr(
            "*", "file_path AS source_file", f"{load_no}L AS load_no"
        )
        readings = select_valid_rows(
            validated, ["load_no", "tree_id", "record_no", "source_file"]
        )
        stored = write_parquet(readings, self._folder, f"readings/load-{load_no}")
        valid_counts = stored.groupBy("tree_id").agg(
            F.expr("count(*) AS rows_analyzed")
        )
        counts = inventory.choices.join(valid_counts, "tree_id", "left").fillna(
            0, ["n_rows", "rows_analyzed"]
        )
        self._ledger.update(
            load_no,
            counts.selectExpr(
                "*",
                f"{load_no}L AS load_no",
                "n_rows AS rows_in",
                "n_rows - rows_analyzed AS rows_unusable",
            ),
        )

    def counts(self) -> DataFrame:
        """Return the input, valid and rejected row counts from each tree's latest load."""
        return self._ledger.read()

    def readings(self) -> DataFrame:
        """Return the current readings with their tree ID, source file and record number."""
        paths = [
            f"{self._folder}/readings/load-{load_no}"
            for load_no in self._ledger.versions()
        ]
        rows = self._spark.read.schema(self._ROWS).parquet(*paths)
        if len(paths) > 1:
            rows = join_lookup(
                rows,
                self.counts().select("tree_id", "load_no"),
                ["tree_id", "load_no"],
                "left_semi",
            )
        return rows.drop("load_no")
