"""Schemas and loader for the Parquet tables read by the built-in jobs."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "readings": "instrument_id string, ts timestamp_ntz, reading double, received_at timestamp_ntz",
    "raw_readings": """row_id bigint, ts string, instrument_id string, reading string,
        gateway string, received_at timestamp_ntz""",
    "qc_flags": """flag_id bigint, ts timestamp_ntz, instrument_id string, reading double,
        qc_status string, qc_reason string""",
    "instruments": """instrument_id string, site string, quantity string, unit string,
        range_min double, range_max double""",
    "input_files": """file_id bigint, tree_id bigint, file_path string, file_bytes binary,
        landed_at timestamp_ntz""",
    "run_requests": """run_id bigint, tree_id bigint, requested_at timestamp_ntz,
        resample_interval string, rolling_window string, anomaly_z string, top_n_anomalies string,
        baseline_instrument string""",
    "manifests": "manifest_id bigint, file_path string, manifest_text string",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``. The schema is inferred for tables not in ``SCHEMAS``."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")
