"""Skew-resistant joins that keep tasks balanced when one key holds a large share of the rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.sizes import estimate_row_bytes
from gaugeline.storage import materialize, materialize_with_total, task_count

BROADCAST_BYTES = 128 * 2**20
_HASH_ENTRY_BYTES = 32
_SLOTS_PER_TASK = 4


def estimate_salt_count(df: DataFrame) -> int:
    """Return the number of salts to use per key when the hot keys are unknown.

    Each salt replicates the other side of the join, so the count grows with the square root of the task count.
    """
    n_tasks = task_count(df.sparkSession)
    return min(n_tasks, 2 * math.isqrt(n_tasks) + 4)


def _replicate_per_salt(df: DataFrame, n_salts: int | str) -> DataFrame:
    return df.withColumn("salt", F.expr(f"explode(sequence(0, {n_salts} - 1))"))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    n_salts: int | str | None = None,
) -> DataFrame:
    """Join ``rows`` (many per key) to ``lookup`` (few per key), salting each key across several tasks.

    The salt is derived from the partition id, so it spreads even exact duplicates and is deterministic
    across task retries. It also puts a shuffle directly under both sides of the join, which lets adaptive
    query execution split a skewed key further. ``n_salts`` is an integer or a SQL expression over the keys.
    """
    n_salts = n_salts or estimate_salt_count(rows)
    salted_df = rows.withColumn("salt", F.expr(f"spark_partition_id() % {n_salts}"))
    return salted_df.join(
        _replicate_per_salt(lookup, n_salts), [*keys, "salt"], how
    ).drop("salt")


def measure_key_skew(rows: DataFrame, keys: Sequence[str]) -> tuple[int, int | str]:
    """Return the row count and the salt count per key, as an integer or a SQL expression over the keys.

    Rows are counted eagerly, in a few hash slots per task. Each slot gets salts in proportion to its row
    count, so a key with a third of the rows gets a third of the tasks and most keys get one.
    """
    n_tasks = task_count(rows.sparkSession)
    slot_sql = f"pmod(xxhash64({', '.join(keys)}), {n_tasks * _SLOTS_PER_TASK:d})"
    slot_counts = dict(rows.groupBy(F.expr(slot_sql)).count().collect())
    n_rows = sum(slot_counts.values())
    hot_slot_entries = [
        f"{slot}L, {math.ceil(n * n_tasks / n_rows)}"
        for slot, n in slot_counts.items()
        if n * n_tasks > n_rows
    ]
    return n_rows, (
        f"coalesce(try_element_at(map({', '.join(hot_slot_entries)}), {slot_sql}), 1)"
        if hot_slot_entries
        else 1
    )


def skew_aware_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a large ``lookup``, salting each key in proportion to its measured share of rows."""
    _, n_salts = measure_key_skew(rows, keys)
    return salted_join(rows, lookup, keys, how, n_salts)


def fan_out_join(
    rows: DataFrame, recipients: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join ``rows`` to all ``recipients`` with the same key, where either side may have a hot key.

    A few input rows can produce most of the output, so they are salted by row hash and always shuffled.
    A broadcast join would leave them in their original partitions.
    """
    n_salts = estimate_salt_count(rows)
    salted_df = rows.withColumn("salt", F.expr(f"pmod(hash(*), {n_salts:d})"))
    return salted_df.join(
        _replicate_per_salt(recipients, n_salts).hint("shuffle_hash"), [*keys, "salt"]
    ).drop("salt")


def entry_bytes_sql(lookup: DataFrame, keys: Sequence[str]) -> str:
    """Return SQL for the estimated size in bytes of a ``lookup`` row in a hash table keyed by ``keys``."""
    return f"{estimate_row_bytes(lookup.schema)} + {estimate_row_bytes(lookup.select(*keys).schema)} + {_HASH_ENTRY_BYTES}"


def fits_broadcast(n_bytes: int) -> bool:
    """Return whether a lookup of ``n_bytes``, the sum of ``entry_bytes_sql``, is small enough to broadcast."""
    return n_bytes <= BROADCAST_BYTES


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    costly: bool = False,
) -> DataFrame:
    """Join a large table to a lookup, broadcasting the lookup to avoid a shuffle if it is small enough.

    The lookup is materialized eagerly, and its hash table size is estimated in the same pass. File size is
    not a reliable guide, since repeated values can compress arbitrarily well. With a large lookup, ``rows``
    is scanned twice, to measure key skew and to join; set ``costly`` to materialize it first in that case.
    """
    materialized_lookup, n_bytes = materialize_with_total(
        lookup, entry_bytes_sql(lookup, keys)
    )
    if costly and not fits_broadcast(n_bytes):
        rows = materialize(rows)
    return join_sized_lookup(rows, materialized_lookup, n_bytes, keys, how)


def join_sized_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    n_bytes: int,
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join to a materialized lookup of known size: broadcast up to ``BROADCAST_BYTES``, otherwise salted."""
    if fits_broadcast(n_bytes):
        return rows.join(F.broadcast(lookup), list(keys), how)
    # Without the merge hint, Spark would auto-broadcast a large lookup whose files are small.
    return skew_aware_join(rows, lookup.hint("merge"), keys, how)


def join_totals(
    rows: DataFrame, totals: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of ``totals``, which has one row per ``by`` group, or at most one row if ungrouped."""
    if by:
        return salted_join(rows, totals, by)
    totals_subquery = totals.select(F.struct(*totals.columns)).scalar()
    return rows.withColumn("totals", totals_subquery).select(*rows.columns, "totals.*")
