"""Lineage queries over the manifests written by upstream processing steps."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.operators.provenance import scrub, flatten_lineage
from gaugeline.queries.inputs import load_input_trees
from gaugeline.sources.inventory import upstream_manifests
from gaugeline.sources.tables import load_table


def scrub_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the stored manifests to strict JSON and report the invalid ones."""
    return scrub(
        load_table(spark, data_dir, "manifests"), "manifest_text", ["manifest_id"]
    )


def upstream_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the manifests in each input tree and report every modified or missing lineage link."""
    return upstream_manifests(load_input_trees(spark, data_dir))


def provenance_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each stored manifest into the processing steps that produced its result."""
    return flatten_lineage(
        load_table(spark, data_dir, "manifests"),
        "manifest_text",
        "file_path",
        ["manifest_id"],
    )
