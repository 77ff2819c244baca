"""Jobs that parse, clean and audit the text rows in ``raw_readings``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugeline.operators import cleaning, examples, quality
from gaugeline.plans import loading
from gaugeline.queries.inputs import load_raw_export
from gaugeline.storage import new_shared_path

# Timestamp layouts declared by the gateway owners, in the order they are tried.
DECLARED_LAYOUTS = (
    "DD.MM.YYYY hh:mm",
    "DD-MM-YYYY hh:mm:ss",
    "M/D/YY h:mm",
    "YYYY-MM-DD h:mm AM",
    "YYYY-MM-DD hh:mm:ss UTC",
    "YYYYMMDDThhmmss",
    "DD-Mon-YYYY",
    "YYYY-MM-DDThh:mm+hh",
    "seconds",
    "milliseconds",
    "nanoseconds",
)


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse mixed-format timestamps to UTC, distinguishing unparseable from out-of-range values."""
    parsed = cleaning.with_parsed_time(load_raw_export(spark, data_dir))
    return cleaning.with_time_status(parsed).selectExpr(
        "row_id", "timestamp", "time_status AS status"
    )


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse numeric and month-name dates, flagging those whose day/month order is ambiguous."""
    return quality.read_mixed_dates(load_raw_export(spark, data_dir), keep=["row_id"])


def recover_declared_layouts(
    spark: SparkSession, data_dir: str, layouts: Sequence[str] = DECLARED_LAYOUTS
) -> DataFrame:
    """Reparse timestamps with the declared layouts to recover rejected rows and correct misparsed values."""
    times = loading.reparse_timestamps(
        load_raw_export(spark, data_dir),
        layouts,
        new_shared_path(spark, "reread"),
        ["row_id"],
    )
    return times.selectExpr(
        "row_id",
        "layout_no",
        "timestamp",
        "time_status AS status",
        "time_change AS change",
        "is_usable AS is_kept",
    )


def infer_time_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each gateway's timestamp layouts from all its rows and write them as layout declarations."""
    raw = load_raw_export(spark, data_dir)
    results_dir = new_shared_path(spark, "layouts")
    return loading.write_inferred_layouts(raw, "gateway", results_dir)


def coerce_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse readings as numbers, distinguishing infinite values from non-numeric and blank ones."""
    parsed = cleaning.with_parsed_number(load_raw_export(spark, data_dir))
    return cleaning.with_reading_status(parsed).selectExpr(
        "row_id", "reading", "reading_status AS status"
    )


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid rows as a typed table, and log how many rows were dropped or relabelled."""
    clean, _ = loading.write_clean(
        load_raw_export(spark, data_dir), new_shared_path(spark, "clean"), ["row_id"]
    )
    return clean


def quarantine_unusable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected rows with their raw values and rejection reasons, so they can be repaired."""
    raw = load_raw_export(spark, data_dir)
    results_dir = new_shared_path(spark, "quarantine")
    return loading.write_quarantine(raw, results_dir, ["row_id", "gateway"]).selectExpr(
        "row_id",
        "raw_timestamp AS ts",
        "raw_instrument_id AS instrument_id",
        "raw_reading AS reading",
        "gateway",
        "time_status",
        "reading_status",
    )


def row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count analysed, dropped (by reason) and relabelled rows, per gateway and in total."""
    return quality.account_rows(
        cleaning.validate_rows(load_raw_export(spark, data_dir)), "gateway"
    )


def timestamp_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each gateway's timestamps by shape, to show which gateways send ambiguous formats."""
    return quality.profile_timestamps(load_raw_export(spark, data_dir), by=["gateway"])


def timestamp_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three examples of each ambiguous timestamp shape, with their parsed values."""
    return examples.merge_candidates(
        examples.select_candidates_per_partition(
            load_raw_export(spark, data_dir), "row_id"
        )
    )


def offset_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count timestamps by UTC offset, since converting them to UTC shifts bucket boundaries."""
    offset_counts = quality.count_zone_markers(
        load_raw_export(spark, data_dir), sender="gateway"
    )
    return offset_counts.withColumnRenamed("n_senders", "n_gateways")
