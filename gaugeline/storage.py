"""Shared storage for intermediate tables and small files.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``. This truncates their lineage,
makes them resilient to executor loss, and gives the planner accurate size statistics.
"""

import logging
import math
import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

logger = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_PART_NAME = re.compile(r"part-(\d+)-.*[-.]c(\d+)(\..*)")

_scratch_roots: dict[str, str] = {}
_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


class Folder:
    """A directory on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._location = self._hadoop.Path(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._hadoop.Path(self._location, name)

    def qualified_path(self) -> str:
        """Return the fully qualified path, including scheme and authority."""
        return self._files.makeQualified(self._location).toString()

    def mounted_path(self) -> str | None:
        """Return the local file system path, or ``None`` if the directory is in remote storage."""
        uri = self._files.makeQualified(self._location).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._files.exists(self._location)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted full paths under this directory that match ``pattern``."""
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.path)
        statuses = (
            self._files.globStatus(self._hadoop.Path(escaped_path, pattern)) or []
        )
        return sorted(status.getPath().toString() for status in statuses)

    def size_bytes(self) -> int:
        """Return the total size of the files under this directory."""
        return self._files.getContentSummary(self._location).getLength()

    def move(self, name: str, new_name: str) -> None:
        """Rename a child of this directory. The destination must not already exist."""
        target = self._child(new_name)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._child(name), target):
            raise OSError(f"could not move {name} to {new_name} in {self.path}")

    def vacate(self, name: str) -> str:
        """Return the path for ``name``, first moving any existing entry to a hidden backup directory."""
        if self._files.exists(self._child(name)):
            backup_name = f".superseded/{uuid.uuid4().hex}/{name}"
            self.move(name, backup_name)
            logger.info("the earlier %s in %s is now %s", name, self.path, backup_name)
        return f"{self.path}/{name}"

    def splice(self, parts: Sequence[str], name: str) -> bool:
        """Concatenate ``parts`` into a new file. Return ``False`` if the file system has no native concat."""
        if not self._files.hasPathCapability(
            self._location, "fs.capability.paths.concat"
        ):
            return False
        sources = self._gateway.new_array(self._hadoop.Path, len(parts))
        for index, part in enumerate(parts):
            sources[index] = self._child(part)
        self._files.create(self._child(name), False).close()
        self._files.concat(self._child(name), sources)
        return True

    def name_parts_in_order(self) -> None:
        """Ensure that newly written part files sort lexicographically in write order.

        Spark zero-pads task numbers to five digits and file counters to three. Larger values break the
        sort order, in which case all part files are renamed with fixed-width sequence numbers.
        """
        parts = [
            _PART_NAME.fullmatch(path.rpartition("/")[2])
            for path in self.glob("part-*")
        ]
        ordered_parts = sorted(parts, key=lambda part: (int(part[1]), int(part[2])))
        if ordered_parts != parts:
            for index, part in enumerate(ordered_parts):
                self.move(part[0], f"part-{index:012d}{part[3]}")

    @contextmanager
    def temporary_child(self, name: str) -> Iterator[str]:
        """Create a subdirectory, which must not already exist, and delete it recursively on exit."""
        if self._files.exists(self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")
        self._files.mkdirs(self._child(name))
        try:
            yield name
        finally:
            self._files.delete(self._child(name), True)

    def create_until_exit(self) -> None:
        """Create this directory, which must not already exist, and delete it when the application exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically, so readers see either the old or the complete new content."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    hadoop_conf = spark._jsc.hadoopConfiguration()
    fs = hadoop.Path(path).getFileSystem(hadoop_conf)
    target = fs.makeQualified(hadoop.Path(path))
    temp_path = hadoop.Path(target.getParent(), f".draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(target.toUri(), hadoop_conf).rename(
        temp_path, target, options
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).open(
        hadoop_path
    )
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gaugeline-"))
    return sc.getCheckpointDir()


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """Log and return a unique path under the shared directory."""
    path = f"{get_shared_root(spark)}/gaugeline/{prefix}-{uuid.uuid4().hex}"
    logger.info("using %s", path)
    return path


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique shared path that is deleted when the current scratch scope or the application exits."""
    shared_root = get_shared_root(spark)
    if shared_root not in _scratch_roots:
        scratch_root = Folder(spark, new_shared_path(spark, "scratch"))
        scratch_root.create_until_exit()
        _scratch_roots[shared_root] = scratch_root.path
    return f"{_current_scope.get() or _scratch_roots[shared_root]}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables created inside the ``with`` block."""
    parent, _, name = new_scratch_path(spark).rpartition("/")
    with Folder(spark, parent).temporary_child(name):
        token = _current_scope.set(f"{parent}/{name}")
        try:
            yield
        finally:
            _current_scope.reset(token)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a scratch directory or the new directory ``path``, and read it back."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_total(df: DataFrame, value_expr: str) -> tuple[DataFrame, int]:
    """Materialize ``df`` and sum the SQL expression ``value_expr`` over its rows in the same pass."""
    observation = Observation()
    result = materialize(
        df.observe(
            observation, F.expr(f"coalesce(sum(bigint({value_expr})), 0) AS total")
        )
    )
    return result, observation.get["total"]


def materialize_in_buckets(df: DataFrame, column: str, n_buckets: int) -> DataFrame:
    """Materialize ``df`` as a table bucketed by ``column``, without a shuffle.

    Each task writes one file per bucket it has rows for. Bucketing metadata can only be declared in the
    catalog, so a table is registered and then dropped as soon as it has been loaded.
    """
    spark = df.sparkSession
    name = f"gaugeline_{uuid.uuid4().hex}"
    df.write.bucketBy(n_buckets, column).saveAsTable(
        name, format="parquet", path=new_scratch_path(spark)
    )
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def get_bucket_count(spark: SparkSession) -> int:
    """Return ``task_count``, capped at the session's maximum number of buckets per table."""
    return min(
        task_count(spark), int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )


def task_count(spark: SparkSession) -> int:
    """Return the task count for stages whose data size understates their cost, so AQE must not coalesce."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def estimate_task_count(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Return enough tasks to keep each within ``max_per_task``, rounded up to a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(math.ceil(total_size / (max_per_task * cores)), 1)


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which is embedded in the plan and needs no Python task."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
