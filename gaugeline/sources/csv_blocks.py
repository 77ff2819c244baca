"""Single-pass speculative parsing of CSV file blocks.

A task parsing a block cannot know whether its first line continues a quoted field, whether another block
invalidates the file, or whether the file's entire timestamp column is numeric. It assumes the likely case and
emits block statistics (the ``facts`` column) that resolve all three afterwards, so each byte is read and
tokenised once.

Only a split inside a record requires reprocessing, and that can happen only if no field closes shortly after
the split point. Each block reports the quote state it would end in had it started inside quotes, and a window
over the file's blocks then determines the true record boundaries (Ge et al., 2019). The file segment around
an incorrect split is then re-read.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from gaugeline.functions import csv_text
from gaugeline.functions.numbers import DECIMAL_NUMBER
from gaugeline.functions.text import strip
from gaugeline.functions.time_text import has_iso_shape
from gaugeline.operators.cleaning import (
    RAW_COLUMNS,
    READING_COLUMNS,
    block_filter_pushdown,
)
from gaugeline.operators.examples import first_examples_sql
from gaugeline.operators.joins import join_lookup
from gaugeline.sources.files import FILE_KEYS, FileSet
from gaugeline.storage import materialize, materialize_with_total

# Results are grouped into segments of this many bytes to limit how much of a file one bad split invalidates.
SEGMENT_BYTES = 2**28
SEGMENT_KEYS = (*FILE_KEYS, "stretch")

# Grouping keys that any aggregation of ``parse_blocks_speculatively`` output must include alongside its own.
SPECULATION_KEYS = (*SEGMENT_KEYS, "facts", "assumes_epoch")


def header_name_exprs(header: str) -> list[str]:
    """Return expressions for the original column names (``written``) and trimmed, lower-cased ones (``names``)."""
    original_names = (
        f"transform({csv_text.fields(header)}, field -> {csv_text.unquote('field')})"
    )
    return [
        f"{original_names} AS written",
        f"transform({original_names}, name -> lower({strip('name')})) AS names",
    ]


def column_index_exprs() -> list[str]:
    """Return expressions for the indexes of the three reading columns in ``names``, using the first match."""
    return [
        f"int(array_position(names, '{name}')) - 1 AS raw_{name}_at"
        for name in READING_COLUMNS
    ]


def with_records(blocks: DataFrame) -> DataFrame:
    """Replace each block's bytes with its decoded ``text`` and data ``records``, both null for invalid UTF-8."""
    text = f"IF(start = 0, {csv_text.strip_bom('decoded')}, decoded)"
    records = f"slice({csv_text.records('text')}, IF(start = 0, 2, 1), {2**30})"
    return (
        blocks.selectExpr(
            "* EXCEPT (file_bytes)", "try_validate_utf8(string(file_bytes)) AS decoded"
        )
        .selectExpr("* EXCEPT (decoded)", f"{text} AS text")
        .selectExpr("*", f"{records} AS records")
    )


def with_raw_values(df: DataFrame) -> DataFrame:
    """Replace ``cells`` and the ``column_index_exprs`` columns with ``RAW_COLUMNS``, null for missing values."""
    other_cols = [
        name
        for name in df.columns
        if name != "cells" and name.removesuffix("_at") not in RAW_COLUMNS
    ]
    return (
        df.selectExpr(
            *other_cols, *(f"get(cells, {col}_at) AS {col}" for col in RAW_COLUMNS)
        )
        .selectExpr(
            *other_cols, *(f"{csv_text.unquote(col)} AS {col}" for col in RAW_COLUMNS)
        )
        .selectExpr(
            *other_cols,
            *(
                f"IF({csv_text.has_value(col)}, {col}, NULL) AS {col}"
                for col in RAW_COLUMNS
            ),
        )
    )


def _decode_blocks(blocks: DataFrame) -> DataFrame:
    """Decode blocks and add the segment index (``stretch``), file ``header`` and column indexes."""
    header = f"coalesce(header, {csv_text.extract_first_record('text')}) AS header"
    decoded_df = (
        with_records(blocks.selectExpr("*", "file_bytes IS NULL AS is_inaccessible"))
        .selectExpr(
            "* EXCEPT (header)", header, f"start div {SEGMENT_BYTES:d} AS stretch"
        )
        .selectExpr("*", header_name_exprs("header")[1])
        .selectExpr("*", *column_index_exprs())
    )
    return block_filter_pushdown(decoded_df, "raw_timestamp_at")


def _any_time_cell_sql(condition: str) -> str:
    """Return SQL that checks whether any non-missing timestamp ``cell`` in a block satisfies ``condition``.

    The search short-circuits on the first match, which is the first record unless the column is numeric.
    """
    field = f"get({csv_text.fields('record')}, raw_timestamp_at)"
    return f"""raw_timestamp_at >= 0 AND exists(records, record -> exists(
        array({csv_text.unquote(field)}), cell -> {csv_text.has_value("cell")} AND {condition}))"""


def _block_stats_sql(field_counts: str, *extra_exprs: str) -> str:
    """Return SQL for the ``facts`` struct: block statistics used to validate the file and its split points."""
    last_record = "coalesce(try_element_at(records, -1), header)"
    is_non_numeric = f"{strip('cell')} NOT RLIKE r'{DECIMAL_NUMBER}'"
    quote_prefixed_text = """('"' || text)"""
    may_close_quote = f"start > 0 AND {csv_text.has_quote('text')}"
    stat_exprs = (
        "start",
        "stop",
        "size_bytes",
        "header",
        "is_inaccessible",
        "records IS NULL AS is_garbled",
        "bigint(array_size(records)) AS n_records",
        f"array_max({field_counts}) AS most_fields",
        f"{_any_time_cell_sql('true')} AS has_time",
        f"{_any_time_cell_sql(is_non_numeric)} AS has_time_text",
        f"{csv_text.ends_inside_quotes(last_record)} AS is_unclosed",
        f"IF({may_close_quote}, {csv_text.ends_inside_quotes(quote_prefixed_text)}, true) AS stays_open",
        f"IF({may_close_quote}, octet_length({csv_text.extract_first_record(quote_prefixed_text)}), NULL) AS overhang",
    )
    return f"struct({', '.join([*stat_exprs, *extra_exprs])}) AS facts"


def compute_block_stats(blocks: DataFrame) -> DataFrame:
    """Reduce each block to its statistics (``facts``), which is all that file validation requires."""
    field_counts = f"transform(records, record -> {csv_text.count_fields('record')})"
    return blocks.selectExpr(*SEGMENT_KEYS, _block_stats_sql(field_counts))


def parse_blocks_speculatively(blocks: DataFrame) -> DataFrame:
    """Return the raw rows of all blocks that have the reading columns, plus one ``facts`` row per block.

    The statistics include ``examples`` of ambiguous timestamps. If all of a block's timestamps are numeric,
    its rows are emitted twice, with ``assumes_epoch`` true and false. Otherwise the flag has no effect and is null.
    """
    has_columns = f"least({', '.join(f'{col}_at' for col in RAW_COLUMNS)}) >= 0"
    ts_fields = "transform(split_records, cells -> get(cells, raw_timestamp_at))"
    non_iso_cells = f"transform({ts_fields}, field -> IF({has_iso_shape('field')}, NULL, {csv_text.unquote('field')}))"
    ts_values = f"transform({non_iso_cells}, cell -> IF({csv_text.has_value('cell')}, {strip('cell')}, NULL))"
    stats = _block_stats_sql(
        "transform(split_records, cells -> size(cells))",
        f"{first_examples_sql(ts_values)} AS examples",
    )
    roles = f"""CASE WHEN ({has_columns}) IS NOT TRUE THEN array('facts')
        WHEN facts.has_time AND NOT facts.has_time_text THEN array('facts', 'epoch', 'text')
        ELSE array('facts', 'rows') END"""
    passthrough_cols = [*SEGMENT_KEYS, *(f"{col}_at" for col in RAW_COLUMNS)]
    rows_df = (
        blocks.selectExpr(
            "*",
            f"transform(records, record -> {csv_text.fields('record')}) AS split_records",
        )
        .selectExpr(*passthrough_cols, "split_records", stats)
        .selectExpr("*", f"explode({roles}) AS role")
        .selectExpr(
            *passthrough_cols,
            "IF(role = 'facts', facts, NULL) AS facts",
            "decode(role, 'epoch', true, 'text', false) AS assumes_epoch",
            "IF(role = 'facts', array(NULL), split_records) AS split_records",
        )
        .selectExpr(
            "* EXCEPT (split_records)",
            "explode(coalesce(split_records, array())) AS cells",
        )
    )
    # Fusing tokenising and parsing into one generated method would make it too large for the JVM to compile.
    return block_filter_pushdown(with_raw_values(rows_df), *RAW_COLUMNS)


def _find_missplit_segments(stats_df: DataFrame) -> DataFrame:
    """Return the blocks of every incorrectly split segment, with the byte range of the records each one starts.

    Each block either sets the quote state to a fixed value, preserves it or toggles it. Files that are
    unreadable regardless of how they are split are skipped.
    """
    partition_by_file = f"PARTITION BY {', '.join(FILE_KEYS)}"
    running_window = f"OVER ({partition_by_file} ORDER BY start)"
    reverse_spec = f"{partition_by_file} ORDER BY start DESC"
    fixed_state = "IF(is_unclosed = stays_open, is_unclosed != flipped, NULL)"
    following_window = (
        f"OVER ({reverse_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    is_unreadable = f"bool_or(is_garbled OR stop = size_bytes AND ends_open) OVER ({partition_by_file})"
    return (
        stats_df.selectExpr(
            "*",
            f"count_if(is_unclosed AND NOT stays_open) {running_window} % 2 = 1 AS flipped",
        )
        .selectExpr(
            "*",
            f"coalesce(last({fixed_state}, true) {running_window}, false) != flipped AS ends_open",
        )
        .selectExpr("*", f"lag(ends_open, 1, false) {running_window} AS starts_open")
        .selectExpr(
            "*",
            """CASE WHEN NOT starts_open THEN start
                    WHEN start + overhang <= stop THEN start + overhang END AS first_record""",
            f"{is_unreadable} AS is_lost",
            f"bool_or(starts_open OR ends_open) OVER ({partition_by_file}, stretch) AS is_spoilt",
        )
        .selectExpr(
            "*",
            f"coalesce(min(first_record) {following_window}, size_bytes) AS next_record",
        )
        .filter("is_spoilt AND NOT is_lost")
        .selectExpr(
            *SEGMENT_KEYS,
            "size_bytes",
            "header",
            "first_record AS start",
            "next_record AS stop",
        )
    )


def extract_block_stats(scanned_df: DataFrame) -> DataFrame:
    """Return one row per block of a ``scan_blocks`` result, with ``facts`` flattened into columns."""
    return scanned_df.filter("facts.start IS NOT NULL").select(*SEGMENT_KEYS, "facts.*")


def scan_blocks(
    files: FileSet,
    summarise: Callable[[DataFrame], DataFrame] = compute_block_stats,
    min_tasks: int = 1,
) -> DataFrame:
    """Eagerly scan the files and return the output of ``summarise``, re-reading incorrectly split segments.

    ``summarise`` must preserve ``SEGMENT_KEYS`` and emit each block's ``facts`` in exactly one row.
    """
    is_missplit = "facts.is_unclosed AND facts.stop < facts.size_bytes"
    blocks = _decode_blocks(files.csv_blocks(least_tasks=min_tasks))
    speculative_df, n_missplit = materialize_with_total(summarise(blocks), is_missplit)
    if not n_missplit:
        return speculative_df
    missplit_df = materialize(
        _find_missplit_segments(extract_block_stats(speculative_df))
    )
    reread_ranges_df = missplit_df.filter("start < stop").drop("stretch")
    reparsed_df = materialize(
        summarise(_decode_blocks(files.csv_blocks(reread_ranges_df, min_tasks)))
    )
    valid_df = join_lookup(
        speculative_df,
        missplit_df.select(*SEGMENT_KEYS).distinct(),
        SEGMENT_KEYS,
        "left_anti",
    )
    return valid_df.unionByName(reparsed_df)
