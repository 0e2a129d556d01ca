"""Import of history CSV files into a stored archive, file by file replaceable.

Every import writes its checked lines into a folder of its own.  A manifest
with one row per file names the import that holds the file's current lines,
and is switched last.  So importing a corrected file replaces all its earlier
rows and rejects at once, readers never see half an import, and the next
import overwrites what an interrupted one left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sunledger.operators.quality import unknown_references
from sunledger.sources.archive_csv import ARCHIVE_FIELDS, classify_lines
from sunledger.sources.sinks import ReplacedTable, read_if_written

STORED_LINES = (
    "file_name string, line_no long, line string, bucket_1d timestamp, sensor_id long, plan_id long, energy_1d double, "
    "total double, power_avg double, power_max double, reason string, accepted boolean, import_no long"
)


def _manifest(spark: SparkSession, store: str) -> ReplacedTable:
    return ReplacedTable(spark, f"{store}/files", "file_name string, import_no long")


def _current_lines(spark: SparkSession, store: str, accepted: bool) -> DataFrame:
    """Stored lines of each file's last import."""
    files = _manifest(spark, store).read().select(F.col("file_name").alias("_file"), F.col("import_no").alias("_import"))
    lines = read_if_written(spark, f"{store}/lines", StructType.fromDDL(STORED_LINES)).where(F.col("accepted") == accepted)
    return lines.join(files, (F.col("import_no") == F.col("_import")) & F.col("file_name").eqNullSafe(F.col("_file")), "left_semi")


def read_archive(spark: SparkSession, store: str) -> DataFrame:
    """Imported archive rows with their file and line."""
    return _current_lines(spark, store, accepted=True).select("file_name", "line_no", *ARCHIVE_FIELDS)


def read_rejects(spark: SparkSession, store: str) -> DataFrame:
    """Lines that could not be imported, with the reason."""
    return _current_lines(spark, store, accepted=False).select("file_name", "line_no", "line", "reason")


def import_archive(lines: DataFrame, sensors: DataFrame, plans: DataFrame, store: str) -> DataFrame:
    """Import history CSV lines (file_name, line_no, line) into the archive in
    the folder ``store`` and return the whole archive.

    All files in ``lines`` replace what was imported of them before, also when
    none of their lines is accepted now.  Replaced lines stay on disk, unread.
    The sensor and plan ids of the archive that the dimensions do not know are
    written to ``unknown_ids`` in the same folder.  Run one import at a time.
    """
    spark = lines.sparkSession
    manifest = _manifest(spark, store)
    import_no = (manifest.newest() or (0, 0))[0] + 1
    accepted = F.col("reason").isNull()
    # An accepted line is stored by its fields alone.
    checked = classify_lines(lines).withColumn("line", F.when(~accepted, F.col("line"))).withColumn("accepted", accepted)
    writer = checked.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("accepted")
    writer.parquet(f"{store}/lines/import_no={import_no}")
    files = lines.select("file_name", F.lit(import_no).cast("long").alias("import_no")).distinct()
    newest = manifest.read().union(files).groupBy("file_name").agg(F.max("import_no").alias("import_no"))
    manifest.replace(newest, import_no)
    archive = read_archive(spark, store)
    unknown = unknown_references({"archive_import": archive}, sensors, plans)
    unknown.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{store}/unknown_ids")
    return archive
