"""Deduplicate lines within a maximum edit distance, using a deletion-neighbourhood join.

A variant of a line marks one gap per allowed edit and deletes at most one character at each gap. Two
lines are within the maximum edit distance if and only if they share a variant. Because a variant records
its gap positions, all lines that share one are within that distance of each other. Each line is therefore
compared only with the earliest in its group, and no group is ever expanded into pairs.

With one edit, variants are generated from coarse to fine. Two lines that differ in one character also
match after deleting the whole block around it, so a block is subdivided only if the text left after
deleting it matches another line: first halves, then progressively shorter blocks, then characters. This
pruning loses no matches and skips nearly all variants of ordinary text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.text import let
from gaugeline.llm.corpus import (
    WORD,
    prepare_doc_key_join,
    to_keyed_texts,
    filter_duplicate_keys,
    to_keyed_rows,
)
from gaugeline.operators.joins import join_lookup
from gaugeline.operators.stationary import PrepartitionedTable
from gaugeline.storage import materialize

_LINES = r"split(text, '\n')"
_LINE_KEY = "struct(xxhash64(line) AS hash, crc32(line) AS checksum) AS line_key"
# Deleting a block costs a pass over its window, so wide windows are narrowed in several steps.
_MAX_BLOCKS = 32
_MAX_WINDOW_CHARS = 128


def _block_deletion_variants(
    context: str, window: str, width: str, missing: str, block_size: str
) -> str:
    """Build SQL for the array of variants that each delete one ``block_size``-character block of ``window``.

    The window is treated as ``width`` characters, of which ``missing`` (0 or 1) are assumed to be absent
    from the deleted block. This aligns it with a line that is one character longer. Each variant has the
    hash of the remaining text as its ``context``, and the deleted block as its narrower ``window``.
    """
    size_sql = f"least({block_size}, {width} - start)"
    remainder_sql = (
        f"left({window}, start), substr({window}, start + {size_sql} - {missing} + 1)"
    )
    return f"""transform(sequence(0, {width} - 1, {block_size}), start -> struct(
        xxhash64({context}, {width}, start, {remainder_sql}) AS context,
        substr({window}, start + 1, {size_sql} - {missing}) AS window, {size_sql} AS width, {missing} AS missing))"""


def _half_deletion_variants() -> str:
    variants_sql = _block_deletion_variants(
        "0", "line", "(n + missing)", "missing", "shiftright(n + missing + 1, 1)"
    )
    return let(
        "n",
        "length(line)",
        f"flatten(transform(array(0, 1), missing -> {variants_sql}))",
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per line that contains a word, with a ``place`` sort key that puts earlier lines first."""
    return (
        docs.selectExpr("doc_key", f"posexplode({_LINES}) AS (line_no, line)")
        .filter(f"line RLIKE {WORD}")
        .selectExpr("struct(doc_key, line_no) AS place", _LINE_KEY, "line")
    )


def _find_candidate_windows(
    docs: PrepartitionedTable, text: str, distinct_lines: DataFrame
) -> DataFrame:
    """Return the short windows of distinct lines whose surrounding text matches another line."""
    shared_halves = filter_duplicate_keys(
        distinct_lines.selectExpr("place", "explode(halves) AS half"), "half"
    )
    halves_by_doc = shared_halves.groupBy("place.doc_key").agg(
        F.expr("collect_list(struct(place.line_no, half)) AS halves")
    )
    return _narrow_to_candidate_blocks(
        docs.join(halves_by_doc, "inner")
        .selectExpr("doc_key", "halves", f"string({text}) AS text")
        .selectExpr("doc_key", "halves", f"{_LINES} AS lines")
        .selectExpr("doc_key", "lines", "inline(halves)")
        .selectExpr(
            "struct(doc_key, line_no) AS place", "half", "lines[line_no] AS line"
        )
        .selectExpr("place", _LINE_KEY, "half", f"inline({_half_deletion_variants()})")
        .filter("context = half")
    )


def _narrow_to_candidate_blocks(windows: DataFrame) -> DataFrame:
    """Recursively narrow windows to the blocks whose context matches another window, until all are short."""
    block_size_sql = f"CAST(ceil(greatest(sqrt(width), width / {_MAX_BLOCKS})) AS INT)"
    variants_sql = _block_deletion_variants(
        "context", "window", "width", "missing", block_size_sql
    )
    blocks = materialize(
        windows.selectExpr("place", "line_key", f"inline({variants_sql})")
    )
    candidates = filter_duplicate_keys(blocks, "context")
    oversized = candidates.filter(f"width > {_MAX_WINDOW_CHARS}")
    if oversized.isEmpty():
        return candidates
    return candidates.filter(f"width <= {_MAX_WINDOW_CHARS}").unionByName(
        _narrow_to_candidate_blocks(oversized)
    )


def _find_near_duplicate_keys(windows: DataFrame, max_edits: int) -> DataFrame:
    """Return the ``line_key`` of each line whose window is within ``max_edits`` of an earlier line's window."""
    variants = windows.selectExpr(
        "place", "line_key", "window", "context AS variant", "window AS rest"
    )
    passthrough_cols = variants.columns[:3]
    for _ in range(max_edits):
        variants = (
            variants.selectExpr("*", "explode(sequence(0, 2 * length(rest))) AS gap")
            .selectExpr("*", "shiftright(gap, 1) AS before", "gap % 2 AS deleted")
            .selectExpr(
                *passthrough_cols,
                "xxhash64(variant, left(rest, before)) AS variant",
                "substr(rest, before + deleted + 1) AS rest",
            )
        )
    variants = variants.selectExpr(
        *passthrough_cols, "xxhash64(variant, rest) AS variant"
    )
    earliest_by_variant = (
        variants.groupBy("variant")
        .agg(F.expr("min(struct(place, window)) AS earliest"), F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    return (
        join_lookup(variants, earliest_by_variant, ["variant"], "inner")
        .filter(
            f"earliest.place < place AND levenshtein(window, earliest.window, {max_edits:d}) >= 0"
        )
        .select("line_key")
    )


def find_repeated_lines(
    docs: DataFrame, max_edits: int = 1, min_fuzzy_chars: int = 0
) -> DataFrame:
    """Return ``doc_key``, 0-based ``line_no`` and ``is_exact`` for each line that duplicates an earlier one.

    Lines are split on line feeds. They are ordered by ``doc_id`` with nulls first, then by a hash of the text
    to break ties, then by line number. A line of any length is a duplicate if any earlier line, kept or not,
    is equal to it or at most ``max_edits`` character insertions, deletions or substitutions away. Where one
    edit can change the meaning of a short line, set ``min_fuzzy_chars`` to require an exact match for lines
    below that length. Blank lines are never duplicates. Rows with the same id and text count as one document.

    With more than one edit, a line of n characters has about ``(2n) ** max_edits`` variants, which is only
    practical for short lines such as titles.
    """
    return _find_repeated_lines(
        prepare_doc_key_join(to_keyed_texts(docs)), "text", max_edits, min_fuzzy_chars
    )


def _find_repeated_lines(
    docs: PrepartitionedTable, text: str, max_edits: int = 1, min_fuzzy_chars: int = 0
) -> DataFrame:
    """Implement ``find_repeated_lines`` for rows whose text is given by the SQL expression ``text``."""
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    texts = docs.rows.selectExpr("doc_key", f"string({text}) AS text")
    is_fuzzy_sql = f"length(line) >= {min_fuzzy_chars:d}"
    halves_sql = f"IF({is_fuzzy_sql} AND {max_edits:d} = 1, {_half_deletion_variants()}.context, NULL) AS halves"
    lines = materialize(
        _explode_lines(texts).selectExpr("place", "line_key", halves_sql)
    )
    distinct_lines = materialize(
        lines.groupBy("line_key").agg(
            F.min("place").alias("place"),
            F.count("*").alias("copies"),
            F.first("halves").alias("halves"),
        )
    )
    duplicate_keys = distinct_lines.filter("copies > 1").selectExpr(
        "line_key", "place AS first", "false AS is_near"
    )
    if max_edits:
        if max_edits == 1:
            windows = _find_candidate_windows(docs, text, distinct_lines)
        else:
            grouped_lines = (
                _explode_lines(texts)
                .filter(is_fuzzy_sql)
                .groupBy("line_key", F.col("line").alias("window"))
            )
            windows = grouped_lines.agg(
                F.min("place").alias("place"), F.lit(0).alias("context")
            )
        near_duplicates = _find_near_duplicate_keys(
            materialize(windows), max_edits
        ).withColumn("is_near", F.lit(True))
        duplicate_keys = duplicate_keys.unionByName(
            near_duplicates, allowMissingColumns=True
        )
    duplicate_keys = duplicate_keys.groupBy("line_key").agg(
        F.min("first").alias("first"), F.max("is_near").alias("is_near")
    )
    return (
        join_lookup(lines.drop("halves"), duplicate_keys, ["line_key"], "inner")
        .withColumn("is_exact", F.expr("coalesce(first < place, false)"))
        .filter("is_exact OR is_near")
        .select("place.*", "is_exact")
    )


def _with_deduplicated_text(rows: DataFrame, text: str, **matching) -> DataFrame:
    docs = prepare_doc_key_join(rows)
    removals = (
        _find_repeated_lines(docs, text, **matching)
        .groupBy("doc_key")
        .agg(
            F.expr("sort_array(collect_set(line_no)) AS removed_lines"),
            F.expr("size(collect_set(line_no) FILTER (WHERE NOT is_exact)) AS n_near"),
        )
    )
    kept_indices_sql = "array_except(sequence(0, size(lines) - 1), removed_lines)"
    joined_lines_sql = (
        rf"array_join(transform({kept_indices_sql}, i -> lines[i]), '\n')"
    )
    deduped_text_sql = let("lines", rf"split({text}, '\n')", joined_lines_sql)
    return docs.join(removals).withColumn(
        "kept_text", F.expr(f"IF(removed_lines IS NULL, {text}, {deduped_text_sql})")
    )


def dedup_lines(docs: DataFrame, **matching) -> DataFrame:
    """Return each row's ``doc_id``, its ``text`` without duplicate lines, and details of what was removed.

    ``removed_lines`` holds the removed line numbers, ``n_removed`` their count, and ``n_near`` the count of
    those with no exact earlier copy. Null and empty texts are unchanged, and duplicate rows get identical
    results. ``matching`` takes the options of ``find_repeated_lines``.
    """
    return _with_deduplicated_text(to_keyed_texts(docs), "text", **matching).selectExpr(
        "doc_key.doc_id",
        "kept_text AS text",
        "coalesce(removed_lines, array()) AS removed_lines",
        "coalesce(array_size(removed_lines), 0) AS n_removed",
        "coalesce(n_near, 0) AS n_near",
    )


def drop_repeated_lines(docs: DataFrame, **matching) -> DataFrame:
    """Remove duplicate lines from ``text``, keeping all columns. Rows that lose all their words are dropped."""
    return (
        _with_deduplicated_text(to_keyed_rows(docs), "row.text", **matching)
        .filter(f"removed_lines IS NULL OR kept_text RLIKE {WORD}")
        .select(F.col("row").withField("text", F.col("kept_text")).alias("row"))
        .select("row.*")
    )
