"""Validate, sanitize and flatten the JSON manifests written by upstream processing steps.

Manifests are sanitized as text and parsed as variants once, then routed by parse status. Those that
Spark's parser accepts stay in the JVM. Only text that it rejects, as malformed or beyond its limits, falls
back to a Python UDF. If nothing is rejected, the query plan has no Python branch.
"""

import json
from collections.abc import Iterator, Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions import json_text
from gaugeline.operators.cleaning import block_filter_pushdown
from gaugeline.storage import materialize_with_total

_SCRUB_RESULT_SCHEMA = "status string, n_replaced bigint, step string, contents string"
_STEPS_SCHEMA = (
    "array<struct<link string, depth int, path string, step string, is_origin boolean>>"
)
_LEVELS_PER_PASS = 16


def _parse_manifests(rows: DataFrame, text: str) -> DataFrame:
    """Add the sanitized ``contents``, ``n_replaced``, the variant ``node`` and unparsed ``refused`` text."""
    split_df = rows.selectExpr(
        "*", f"{json_text.split_and_nullify_non_finite(text)} AS parts"
    )
    scrubbed_df = block_filter_pushdown(split_df, "parts").selectExpr(
        "* EXCEPT (parts)",
        "array_join(parts, '', 'null') AS contents",
        "bigint(size(filter(parts, part -> part IS NULL))) AS n_replaced",
    )
    parsed_df = block_filter_pushdown(scrubbed_df, "contents").selectExpr(
        "*", f"{json_text.parse_whole('contents')} AS parsed"
    )
    return block_filter_pushdown(parsed_df, "parsed").selectExpr(
        "* EXCEPT (parsed)",
        f"IF({_is_object('parsed[0]')}, parsed[0], NULL) AS node",
        f"IF(parsed IS NULL, coalesce({text}, ''), NULL) AS refused",
    )


def _split_by_parse_status(parsed_df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Materialize parsed rows and return the accepted and rejected ones (``None`` if none are rejected)."""
    materialized_df, n_rejected = materialize_with_total(
        parsed_df, "refused IS NOT NULL"
    )
    return materialized_df.where("refused IS NULL"), (
        materialized_df.where("refused IS NOT NULL") if n_rejected else None
    )


def _is_object(value: str) -> str:
    return f"try_cast({value} AS struct<step: variant>) IS NOT NULL"


def _string_field_sql(node: str, key: str) -> str:
    field_sql = f"try_variant_get({node}, '$.{key}')"
    return f"IF(schema_of_variant({field_sql}) = 'STRING', string({field_sql}), NULL)"


def _get_string_field(node: dict, key: str) -> str | None:
    """Return a field if it is a string, replacing lone surrogates, which JSON allows but Spark does not."""
    value = node.get(key)
    is_string = isinstance(value, str) and value.startswith('"')
    return json.loads(value).encode(errors="replace").decode() if is_string else None


def _decode(text: str | None) -> tuple[dict | None, str | None]:
    """Decode a JSON object and return ``(object, None)``, or ``(None, error_status)`` on failure."""
    try:
        value = json_text.decode(text or "")
    except ValueError:
        return None, "malformed"
    return (value, None) if isinstance(value, dict) else (None, "not_object")


def _scrub_manifest(text: str | None) -> tuple:
    manifest, error = _decode(text)
    if error:
        return error, None, None, None
    contents, n_replaced = json_text.encode(manifest)
    return (
        "scrubbed" if n_replaced else "kept",
        n_replaced,
        _get_string_field(manifest, "step"),
        contents,
    )


def _iter_lineage_steps(text: str | None, root_path: str) -> Iterator[tuple]:
    manifest, error = _decode(text)
    stack = [] if error else [("0", 0, root_path, manifest)]
    while stack:
        link, depth, path, node = stack.pop()
        upstream = node.get("upstream_manifests")
        children = [
            (
                f"{link}.{index}",
                depth + 1,
                _get_string_field(entry, "path"),
                entry["contents"],
            )
            for index, entry in enumerate(
                upstream if isinstance(upstream, list) else []
            )
            if isinstance(entry, dict) and isinstance(entry.get("contents"), dict)
        ]
        yield link, depth, path, _get_string_field(node, "step"), not children
        stack.extend(children)


def scrub(rows: DataFrame, text: str, keep: Sequence[str] = ()) -> DataFrame:
    """Convert the manifests in ``text`` to strict JSON.

    Returns the ``keep`` columns plus ``status``, ``n_replaced``, ``step`` and ``contents``. The status is
    ``kept``, ``scrubbed`` (non-finite numbers were replaced), ``not_object`` or ``malformed``.
    """

    @F.pandas_udf(_SCRUB_RESULT_SCHEMA)
    def scrub_udf(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(_scrub_manifest, texts),
            columns=["status", "n_replaced", "step", "contents"],
        )

    result_sql = f"""IF(node IS NULL,
        struct('not_object' AS status, NULL AS n_replaced, NULL AS step, NULL AS contents),
        struct(IF(n_replaced > 0, 'scrubbed', 'kept') AS status, n_replaced,
            {_string_field_sql("node", "step")} AS step, contents))"""
    accepted_df, rejected_df = _split_by_parse_status(
        _parse_manifests(rows, text).selectExpr(
            *keep, "refused", f"{result_sql} AS verdict"
        )
    )
    if rejected_df is not None:
        accepted_df = accepted_df.unionByName(
            rejected_df.withColumn("verdict", scrub_udf("refused"))
        )
    return accepted_df.select(*keep, "verdict.*")


def _flatten_level(steps_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Expand one level: add a row per child of each ``node``, and set the parent's ``node`` to null."""
    entries_sql = "coalesce(try_variant_get(node, '$.upstream_manifests', 'array<variant>'), array())"
    children_sql = f"""filter(transform({entries_sql}, (entry, place) -> struct(
        concat(link, '.', place) AS link, depth + 1 AS depth, {_string_field_sql("entry", "path")} AS path,
        {_string_field_sql("entry", "contents.step")} AS step, false AS is_origin,
        try_variant_get(entry, '$.contents') AS node)), child -> {_is_object("child.node")})"""
    parent_sql = """struct(link, depth, path, step,
        IF(node IS NULL, is_origin, size(children) = 0) AS is_origin, NULL AS node)"""
    expanded_sql = f"flatten(transform(array({children_sql}), children -> children || array({parent_sql})))"
    return steps_df.selectExpr(*keep, f"inline({expanded_sql})")


def flatten_lineage(
    rows: DataFrame, text: str, path: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per manifest, including those nested at any depth under ``upstream_manifests``.

    A step's ``link`` is its index path from the root, such as ``0.2.1``; ``is_origin`` marks the leaves.
    """

    @F.pandas_udf(_STEPS_SCHEMA)
    def list_steps_udf(texts: pd.Series, paths: pd.Series) -> pd.Series:
        return pd.Series(
            [
                list(_iter_lineage_steps(text, path))
                for text, path in zip(texts, paths, strict=True)
            ]
        )

    accepted_df, rejected_df = _split_by_parse_status(
        _parse_manifests(rows, text).selectExpr(
            *keep, f"{path} AS path", "node", "refused"
        )
    )
    root_exprs = (
        "'0' AS link",
        "0 AS depth",
        "path",
        f"{_string_field_sql('node', 'step')} AS step",
    )
    steps_df = accepted_df.where("node IS NOT NULL").selectExpr(
        *keep, *root_exprs, "false AS is_origin", "node"
    )
    flattened_dfs, n_pending = [], 1
    while n_pending:
        for _ in range(_LEVELS_PER_PASS):
            steps_df = _flatten_level(steps_df, keep)
        materialized_df, n_pending = materialize_with_total(
            steps_df, "node IS NOT NULL"
        )
        flattened_dfs.append(materialized_df.where("node IS NULL").drop("node"))
        steps_df = materialized_df.where("node IS NOT NULL")
    if rejected_df is not None:
        flattened_dfs.append(
            rejected_df.select(*keep, F.inline(list_steps_udf("refused", "path")))
        )
    return reduce(DataFrame.unionByName, flattened_dfs)
