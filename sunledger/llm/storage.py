"""Intermediate tables that outlive the executors that computed them."""

from __future__ import annotations

import shutil
import tempfile
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from sunledger.session import new_run_dir


@lru_cache(maxsize=None)
def _package_archive(application: str) -> str:
    package = Path(__file__).parents[1]
    return shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)


def ship_package(spark: SparkSession) -> None:
    """Let Spark send this package to all Python workers, which may not have it installed."""
    context = spark.sparkContext
    archive = _package_archive(context.applicationId)
    if not any(file.endswith("/" + Path(archive).name) for file in context.listFiles):
        context.addPyFile(archive)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and read it back.

    Used where a result is read several times or where lineage would grow
    with every iteration.  A lost executor costs only a reread.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name) + "/table"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
