"""Writing stored tables: partitioned appends, partition replacement and
versioned publishing.

Plain Parquet folders have no transactions, so these patterns make writes
safe to rerun and safe to read concurrently:

* ``replace_partitions`` overwrites exactly the partitions present in the
  new data (dynamic partition overwrite) and leaves every other partition
  alone.
* ``replace_dates`` and ``replace_scope`` first stage the new content in a
  fresh folder (which also cuts its lineage from the table being
  replaced), overwrite the partitions it covers, and drop the partitions
  in scope that it no longer covers -- so a refresh, a retention run or a
  rerun of an ingest batch leaves nothing of an earlier run behind.
* ``publish_version`` writes a complete new version of a table (or of a set
  of tables) into its own folder and only then writes a small commit
  marker.  Readers resolve the newest marker, so they see either the old or
  the new version, never a half-written one.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_if_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stored rows of a table, or none where nothing was ever written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def with_date(df: DataFrame, time_col: str = "time", name: str = "date") -> DataFrame:
    """Add the UTC calendar date of ``time_col`` (session time zone is UTC)."""
    return df.withColumn(name, F.to_date(F.col(time_col)))


def append_partitioned(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Append rows as new files; existing partitions and files are untouched."""
    df.write.mode("append").partitionBy(*partition_cols).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Overwrite only the partitions that occur in ``df``."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def _markers(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/commits"


def new_version_id() -> str:
    """Version ids sort by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def version_dir(table_dir: str, version: str) -> str:
    return f"{table_dir.rstrip('/')}/versions/{version}"


def stage_version(table_dir: str) -> tuple[str, str]:
    """Reserve a new, not yet visible version: returns (version id, folder)."""
    version = new_version_id()
    return version, version_dir(table_dir, version)


def commit_version(spark: SparkSession, table_dir: str, version: str) -> None:
    """Make a fully written version current by writing its commit marker."""
    marker = spark.createDataFrame([(version,)], "version string")
    marker.coalesce(1).write.mode("errorifexists").json(f"{_markers(table_dir)}/{version}")


def publish_version(spark: SparkSession, table_dir: str, parts: dict[str, DataFrame]) -> str:
    """Write every DataFrame of ``parts`` into one new version, then commit it.

    ``parts`` maps a sub-table name to its rows ("" for a single table).
    The commit marker is written last, so an interrupted publish leaves the
    previous version current.  Returns the new version id.
    """
    version, base = stage_version(table_dir)
    for name, df in parts.items():
        df.write.mode("errorifexists").parquet(f"{base}/{name}" if name else base)
    commit_version(spark, table_dir, version)
    return version


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    """Newest committed version of a versioned table, or None."""
    try:
        markers = (
            spark.read.schema("version string")
            .option("recursiveFileLookup", "true")
            .json(_markers(table_dir))
        )
    except Exception as err:  # no marker folder yet
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
    row = markers.agg(F.max("version").alias("v")).first()
    return row.v if row else None


def read_version(spark: SparkSession, table_dir: str, name: str = "", version: str | None = None) -> DataFrame:
    """Read a sub-table of the current (or the given) version."""
    version = version or current_version(spark, table_dir)
    if version is None:
        raise FileNotFoundError(f"no published version in {table_dir}")
    base = version_dir(table_dir, version)
    return spark.read.parquet(f"{base}/{name}" if name else base)


class ReplacedTable:
    """A small table that is replaced as a whole, in place, while others read it.

    There are two copies.  Each version is derived from the one before it and
    overwrites the other copy, whose marker is written last.  So readers find
    a complete table, and writing a version again after a failure starts from
    the same rows as the first time.  Versions are increasing numbers, such
    as micro-batch ids.
    """

    def __init__(self, spark: SparkSession, path: str, columns: str):
        self.spark, self.path = spark, path.rstrip("/")
        self.schema = StructType.fromDDL(columns)

    def newest(self, before: int | None = None) -> tuple[int, int] | None:
        """(version, copy) of the newest complete version, or of the newest one below ``before``."""
        markers = read_if_written(self.spark, f"{self.path}/done", StructType.fromDDL("version long, copy int"))
        return max((tuple(row) for row in markers.collect() if before is None or row["version"] < before), default=None)

    def read(self, before: int | None = None) -> DataFrame:
        """The rows as last written, or as the versions below ``before`` left them."""
        newest = self.newest(before)
        if newest is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/copy-{newest[1]}")

    def replace(self, rows: DataFrame, version: int) -> None:
        """Make ``rows`` the table; they may be derived from ``read(before=version)``."""
        newest = self.newest(version)
        copy = 0 if newest is None else 1 - newest[1]
        static = {"partitionOverwriteMode": "static"}
        rows.select(*self.schema.names).write.mode("overwrite").options(**static).parquet(f"{self.path}/copy-{copy}")
        marker = self.spark.range(1).select(F.lit(version).cast("long").alias("version"))
        marker.coalesce(1).write.mode("overwrite").options(**static).parquet(f"{self.path}/done/copy={copy}")


def stored_dates(spark: SparkSession, table_path: str, schema, partition_col: str = "date") -> list:
    """Date partitions present in a date-partitioned table, from its file
    listing (no file is opened)."""
    dirs = _partition_dirs(spark, table_path, schema, [partition_col])
    return sorted(date.fromisoformat(v[0]) for v in dirs if v[0] != "__HIVE_DEFAULT_PARTITION__")


def drop_folders(spark: SparkSession, data_schema: StructType, folders: list[str]) -> None:
    """Overwrite each partition folder with nothing, so that the table no longer has the partition.

    A write of no rows that is itself partitioned by a column leaves no data
    file, and later listings do not find the partition again.  The folders
    are disjoint, so the writes run as concurrent Spark jobs.
    """
    if not folders:
        return
    nothing = spark.createDataFrame([], data_schema).write.mode("overwrite").option("partitionOverwriteMode", "static")
    nothing = nothing.partitionBy(data_schema.fieldNames()[0])
    with ThreadPoolExecutor(max_workers=min(8, len(folders))) as pool:
        list(pool.map(nothing.parquet, folders))


def drop_partitions(spark: SparkSession, table_path: str, schema, dates: list, partition_col: str = "date") -> None:
    """Drop the given date partitions of a Parquet table; the folders of all
    other partitions are not touched."""
    data_cols = StructType([f for f in schema.fields if f.name != partition_col])
    folders = [f"{table_path.rstrip('/')}/{partition_col}={d.isoformat()}" for d in dates]
    drop_folders(spark, data_cols, folders)


def replace_dates(
    spark: SparkSession,
    table_path: str,
    schema,
    new_rows: DataFrame,
    dates: list,
    staging_path: str,
    partition_col: str = "date",
) -> None:
    """Make ``new_rows`` the complete content of the date partitions ``dates``.

    The rows are first written to ``staging_path`` (which also cuts their
    lineage from the table being replaced), then the staged dates replace
    their partitions by dynamic overwrite, and dates left without rows are
    dropped.  Every other partition stays as it is, so a rerun with the same
    input leaves the table unchanged.
    """
    cols = [f.name for f in schema.fields]
    new_rows.select(*cols).write.mode("errorifexists").partitionBy(partition_col).parquet(staging_path)
    staged = spark.read.schema(schema).parquet(staging_path)
    staged_dates = set(stored_dates(spark, staging_path, schema, partition_col))
    if staged_dates:
        replace_partitions(staged, table_path, [partition_col])
    if left := set(dates) - staged_dates:
        present = set(stored_dates(spark, table_path, schema, partition_col))
        drop_partitions(spark, table_path, schema, sorted(left & present), partition_col)


def _partition_dirs(spark: SparkSession, path: str, schema: StructType, cols: list[str]) -> dict[tuple, str]:
    """Partition folders of a partitioned table from its file listing (no
    data is read): partition values (as text) -> folder path.

    The listing gives URIs: decoding one gives the folder's path, in which
    the partition values are escaped once more.
    """
    try:
        files = spark.read.schema(schema).parquet(path).inputFiles()
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return {}
        raise
    dirs = {}
    for f in files:
        folder = unquote(f.rsplit("/", 1)[0])
        parts = dict(seg.split("=", 1) for seg in folder.split("/") if "=" in seg)
        if all(c in parts for c in cols):
            dirs[tuple(unquote(parts[c]) for c in cols)] = folder
    return dirs


def replace_scope(
    df: DataFrame,
    path: str,
    partition_cols: list[str],
    scope_col: str,
    scope: list | None,
    staging_path: str,
    order: list[str] = (),
) -> None:
    """Make ``df`` the complete content of the table for the given values of
    ``scope_col`` (all values when ``scope`` is None).  Rows are written
    sorted by the partition columns, then ``order``, within each file.

    Rows are staged first, then replace their partitions by dynamic
    overwrite; partitions within the scope that the new rows no longer
    cover (a rerun that now produces fewer dates, or nothing) are dropped,
    so a rerun never leaves rows of an earlier run behind.
    """
    spark = df.sparkSession
    sort = [*partition_cols, *order]
    df.sortWithinPartitions(*sort).write.mode("errorifexists").partitionBy(*partition_cols).parquet(staging_path)
    new = _partition_dirs(spark, staging_path, df.schema, partition_cols)
    if new:
        staged = spark.read.schema(df.schema).parquet(staging_path).sortWithinPartitions(*sort)
        replace_partitions(staged, path, partition_cols)
    existing = _partition_dirs(spark, path, df.schema, partition_cols)
    if not new and not existing:
        # Leave an empty table that readers find, rather than none.
        spark.createDataFrame([], df.schema).write.mode("append").partitionBy(*partition_cols).parquet(path)
    index = partition_cols.index(scope_col)
    wanted = None if scope is None else {str(v) for v in scope}
    data_cols = StructType([f for f in df.schema.fields if f.name not in partition_cols])
    stale = [
        folder
        for values, folder in sorted(existing.items())
        if values not in new and (wanted is None or values[index] in wanted)
    ]
    drop_folders(spark, data_cols, stale)
