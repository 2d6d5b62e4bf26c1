"""Readers for landed feeds and stored tables.

Every read declares its schema, so a scan never infers types and Parquet
column pruning and filter pushdown apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equiscan import schemas


def table_path(root: str, name: str) -> str:
    """Location of a landed table under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one landed table with its declared schema."""
    if name not in schemas.LANDED:
        raise ValueError(f"unknown landed table: {name}")
    return spark.read.schema(schemas.LANDED[name]).parquet(table_path(root, name))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def committed_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders right below ``path`` whose write has been committed."""
    if not path_exists(spark, path):
        return []
    top = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [x.getPath().getName() for x in fs.listStatus(top)
            if x.isDirectory() and fs.exists(x.getPath().suffix("/_SUCCESS"))]


def empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``; an absent table reads as empty."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return empty(spark, schema)
