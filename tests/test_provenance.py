"""Test sanitizing upstream manifests and flattening their lineage."""

import random
from functools import partial

import pytest

from gaugeline.functions import json_text
from gaugeline.operators import provenance as operators
from gaugeline.queries import provenance
from gaugeline.sources.inventory import upstream_manifests
from gaugeline.storage import create_local_df
from tests.brute_force.manifests import validate_manifest, text_or_none, unfold
from tests.support import (
    assert_same_rows,
    get_node_metrics,
    collect_rows,
    run_sql,
    make_stored_files,
    parse_strict_json,
)

# Synthetic manifests, several of them deliberately malformed.
EDGE_CASE_MANIFESTS = [
    (b' {"step": "qc", "rows": 10}\n', "kept", 0, {"step": "qc", "rows": 10}),
    (
        b'{"a": NaN, "b": [-Infinity, "NaN"]}',
        "scrubbed",
        2,
        {"a": None, "b": [None, "NaN"]},
    ),
    (b'{"a": {"b": [[1e400]]}}', "scrubbed", 1, {"a": {"b": [[None]]}}),
    (b'{"a": NaN, "a": 1}', "kept", 0, {"a": 1}),
    (b'{"a": 1' + b"0" * 400 + b"}", "kept", 0, {"a": 10**400}),
    (b'{"step": "\\ud800"}', "kept", 0, {"step": "\ud800"}),
    (b"[1, 2]", "not_object", None, None),
    (b"NaN", "not_object", None, None),
    (b"null", "not_object", None, None),
    (b"", "malformed", None, None),
    (b'{"a": nan}', "malformed", None, None),
    (b"{} {}", "malformed", None, None),
    (b"\xef\xbb\xbf{}", "malformed", None, None),
    (b'{"a": "\xff"}', "malformed", None, None),
    (b"[" * 200_000, "malformed", None, None),
]


def test_edge_case_manifests(spark):
    trees = {
        tree_id: {"up/manifest.json": case[0]}
        for tree_id, case in enumerate(EDGE_CASE_MANIFESTS)
    }
    trees[0] |= {
        ".old/manifest.json": b"{}",
        "Manifest.JSON": b"{}",
        "my_manifest.json": b"{}",
    }
    rows = (
        upstream_manifests(make_stored_files(spark, trees)).orderBy("tree_id").collect()
    )
    assert [
        (row.status, row.n_replaced, row.contents and parse_strict_json(row.contents))
        for row in rows
    ] == [case[1:] for case in EDGE_CASE_MANIFESTS]


def test_scrub_manifests(spark, data_dir):
    texts = dict(
        run_sql(data_dir, "SELECT manifest_id, manifest_text FROM manifests")[1]
    )
    for manifest_id, status, n_replaced, step, contents in collect_rows(
        provenance.scrub_manifests(spark, data_dir)
    ):
        expected = validate_manifest(texts.pop(manifest_id))
        assert (
            status,
            n_replaced,
            contents and parse_strict_json(contents),
        ) == expected
        assert step == text_or_none((expected.contents or {}).get("step"))
    assert not texts


def test_provenance_chain(spark, data_dir):
    expected = [
        (manifest_id, *step)
        for manifest_id, path, text in run_sql(data_dir, "FROM manifests")[1]
        if (contents := validate_manifest(text).contents) is not None
        for step in unfold(contents, path)
    ]
    assert_same_rows(provenance.provenance_chain(spark, data_dir), expected)


@pytest.mark.parametrize("depth", [20, 5000])
def test_deep_lineage_is_fully_flattened_and_indices_count_skipped_entries(
    spark, depth
):
    prefix = '{"step":"qc","upstream_manifests":["junk",{"contents":[]},{"path":1,"contents":'
    text = prefix * depth + '{"step":7,"limit":NaN}' + "}]}" * depth
    manifests_df = create_local_df(spark, [(text, "top")], "text string, file string")
    assert collect_rows(operators.scrub(manifests_df, "text")) == [
        ("scrubbed", 1, "qc", text.replace("NaN", "null"))
    ]
    steps = collect_rows(
        operators.flatten_lineage(manifests_df, "text", "file").orderBy("depth")
    )
    assert steps[:2] == [("0", 0, "top", "qc", False), ("0.2", 1, None, "qc", False)]
    assert steps[depth:] == [("0" + ".2" * depth, depth, None, None, True)]


def test_typical_manifests_skip_python_fallback(spark):
    texts = [(case[0].decode(),) for case in EDGE_CASE_MANIFESTS[:9]]
    fallback_df = (
        operators._parse_manifests(create_local_df(spark, texts, "text string"), "text")
        .select("refused")
        .dropna()
    )
    assert collect_rows(fallback_df) == [('{"a": NaN, "a": 1}',)]


@pytest.mark.parametrize(
    "operator", [operators.scrub, partial(operators.flatten_lineage, path="file")]
)
def test_natively_parsed_manifests_bypass_python_udf(spark, operator):
    def get_python_udf_row_counts(texts: list[str]) -> list[int]:
        manifests_df = create_local_df(
            spark, [(text, "a") for text in texts], "text string, file string"
        )
        result_df = operator(manifests_df, "text")
        assert len(result_df.collect()) == len(texts)
        return get_node_metrics(
            result_df, "ArrowEvalPythonExec", "pythonNumRowsReceived"
        )

    natively_parsed_texts = ['{"step": "qc"}', '{"limit": NaN}'] * 20
    assert get_python_udf_row_counts(natively_parsed_texts) == []
    assert get_python_udf_row_counts([*natively_parsed_texts, '{"a": 1, "a": 2}']) == [
        1
    ]


@pytest.mark.parametrize("route", ["spark", "python"])
def test_spark_and_python_parsers_agree_on_fuzzed_json(spark, monkeypatch, route):
    rng = random.Random(1)
    valid_tokens = '{ "step" : "a\\"NaN" , "b" : [ -1.5e999 , NaN , { } , 10 , true ] , "c" : { "d" : null } }'.split()
    fuzz_tokens = [
        *valid_tokens,
        "",
        "",
        "\\",
        '"',
        "-",
        "0",
        "e5",
        "\t",
        "\f",
        "Infinity",
        '"\\ud800"',
        '],"x"]',
        "/**/",
    ]
    texts = [None]
    for _ in range(4000):
        texts.append(
            "".join(
                rng.choice(fuzz_tokens) if rng.random() < 0.04 else token
                for token in valid_tokens
            )
        )
    if route == "python":
        monkeypatch.setattr(
            json_text, "parse_whole", lambda _: "CAST(NULL AS array<variant>)"
        )
    rows = collect_rows(
        operators.scrub(
            create_local_df(spark, list(zip(texts)), "text string"), "text", ["text"]
        )
    )
    for text, status, n_replaced, _, contents in rows:
        assert (
            status,
            n_replaced,
            contents and parse_strict_json(contents),
        ) == validate_manifest(text), text
