"""Readers of the stored telemetry tables.

A tables folder holds one Parquet dataset per table, named ``<table>.parquet``.
Every table is read with its declared schema, so Catalyst can prune columns
and push filters into the scan without a schema-inference pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sunledger.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read stored table ``name`` from ``tables_dir`` with its declared schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read stored table ``name`` as a stream of its files, in stored order.

    The path is given as a one-character glob (``.parque[t]``): it names
    exactly this dataset whether it is a single file or a folder of files,
    and a glob keeps the file source from requiring a folder.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_path(tables_dir, name)[:-1] + "[t]")


class Tables:
    """Stored tables of one folder, read on demand with declared schemas.

    Opening a folder pins the session time zone to UTC: day, month and year
    boundaries of every job are UTC boundaries.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
            spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.tables_dir = tables_dir

    def __call__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    def stream(self, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
        return stream_table(self.spark, self.tables_dir, name, max_files_per_trigger)
