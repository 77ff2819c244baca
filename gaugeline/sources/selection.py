"""Selection of one source readings file per tree.

Quality-check output is used only if no other file qualifies. Canonical names take priority, with ties
broken by the first path; otherwise the largest file is selected, with ties broken by the greatest path.
Selection is an aggregation, so partial states from different batches of files can be merged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.sources.csv_files import COLLIDING_COLUMNS, HAS_READINGS
from gaugeline.sources.files import FILE_NAME

# File names that identify a readings file, in priority order.
CANONICAL_NAMES = ("clean_readings.csv", "readings.csv")

_FILE_COUNTS = {
    "n_csv_files": "true",
    "n_unreadable": "status = 'unreadable'",
    "n_rejected": "status = 'rejected'",
    "n_candidates": HAS_READINGS,
}

SELECTION_STATE_SCHEMA = """tree_id bigint,
    named struct<is_qc boolean, name_rank bigint, route array<string>, file_path string, n_rows bigint>,
    largest struct<is_plain boolean, size_bytes bigint, file_path string, n_rows bigint>,
    n_csv_files bigint, n_unreadable bigint, n_rejected bigint, n_candidates bigint"""


def to_selection_states(validated_files: DataFrame) -> DataFrame:
    """Map each file to a partial selection state for its tree, based on that file alone."""
    ranked = validated_files.selectExpr(
        "*",
        f"array_position(array{CANONICAL_NAMES}, lower({FILE_NAME})) AS name_rank",
        "status = 'qc_output' AS is_qc",
    )
    return ranked.selectExpr(
        "tree_id",
        f"""IF({HAS_READINGS} AND name_rank > 0,
            struct(is_qc, name_rank, split(file_path, '/') AS route, file_path, n_rows),
            NULL) AS named""",
        f"""IF({HAS_READINGS},
            struct(NOT is_qc AS is_plain, size_bytes, file_path, n_rows), NULL) AS largest""",
        *(f"bigint({condition}) AS {name}" for name, condition in _FILE_COUNTS.items()),
    )


def selection_state_aggs() -> list[Column]:
    """Return the aggregate expressions that merge a tree's partial selection states."""
    counts = (f"coalesce(sum({name}), 0) AS {name}" for name in _FILE_COUNTS)
    return [
        F.expr(agg)
        for agg in ("min(named) AS named", "max(largest) AS largest", *counts)
    ]


def with_selected_source(merged_states: DataFrame) -> DataFrame:
    """Derive ``source_file``, ``chosen_by``, ``is_qc_source`` and ``n_rows`` from merged selection states."""
    selected_by_name = "named.is_qc != largest.is_plain"
    return merged_states.selectExpr(
        "* EXCEPT (named, largest)",
        f"IF({selected_by_name}, named.file_path, largest.file_path) AS source_file",
        f"""CASE WHEN {selected_by_name} THEN element_at(array{CANONICAL_NAMES}, int(named.name_rank))
                 WHEN largest IS NOT NULL THEN 'largest' END AS chosen_by""",
        "NOT largest.is_plain AS is_qc_source",
        f"IF({selected_by_name}, named.n_rows, largest.n_rows) AS n_rows",
    )


def select_sources(
    validated_files: DataFrame, trees: DataFrame | None = None
) -> DataFrame:
    """Return the source of each tree in ``validated_files`` or ``trees``, or null if no file qualifies."""
    states = to_selection_states(validated_files)
    if trees is not None:
        states = states.unionByName(trees, allowMissingColumns=True)
    return with_selected_source(states.groupBy("tree_id").agg(*selection_state_aggs()))


def with_selection_outcome(df: DataFrame, as_export: bool = False) -> DataFrame:
    """Add each file's selection outcome to validation results joined with their tree's selected source.

    An unselected candidate (``is_passed_over``) has a ``reason``, and ``is_qc_output`` marks it as the
    expected QC sibling of a checked file rather than an alternative source. A selected file (``is_chosen``)
    lists its ``dropped_columns``. ``as_export`` selects every eligible file and makes the tree the source.
    """
    is_qc_sibling = "status = 'qc_output' AND NOT is_qc_source"
    is_chosen = (
        f"({HAS_READINGS} AND NOT ({is_qc_sibling}))"
        if as_export
        else "(file_path <=> source_file)"
    )
    if as_export:
        df = df.withColumns({"source_file": F.lit("."), "chosen_by": F.lit("export")})
    return df.selectExpr(
        "* EXCEPT (written)",
        f"{is_chosen} AS is_chosen",
        f"IF({is_chosen}, {COLLIDING_COLUMNS}, array()) AS dropped_columns",
        f"{HAS_READINGS} AND NOT {is_chosen} AS is_passed_over",
        f"{is_qc_sibling} AS is_qc_output",
        f"""CASE WHEN {is_qc_sibling} THEN 'it is quality-check output and still holds dropped rows'
                 WHEN chosen_by = 'largest' THEN concat(source_file, ' was preferred for its size')
                 ELSE concat(source_file, ' was preferred for its name') END AS reason""",
    )
