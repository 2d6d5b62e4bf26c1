"""Small helpers shared by the corpus operators: reading, running Arrow functions, saving steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equiscan.session import ship_package, work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: str) -> DataFrame:
    """``mapInArrow`` with this package available on every executor."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as it takes to differ from the columns of ``df``."""
    taken = {x.lower() for x in df.columns}
    while name in taken:
        name += "_"
    return name


def save_step(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the shared checkpoint folder.

    Later steps read the files instead of repeating the work, also after an
    executor is lost.
    """
    work_dir(df.sparkSession)
    return df.checkpoint()


def save_and_clear(df: DataFrame) -> DataFrame:
    """``save_step`` that also removes the shuffled data behind these rows, which nothing reads any more.

    Else it stays on the executors' disks until the driver collects its garbage.
    """
    conf, name = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name, "false")
    conf.set(name, "true")
    try:
        # The setting holds for frames made from now on.
        return save_step(df.select("*"))
    finally:
        conf.set(name, before)


def shuffle_partitions(spark: SparkSession) -> int:
    """How many partitions the session uses for shuffled data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def even_parts(spark: SparkSession) -> list[int]:
    """One number for each shuffle partition, such that rows dealt out by these numbers fill every partition.

    Consecutive numbers would hash to some partitions several times and leave
    a third of them empty.
    """
    n = shuffle_partitions(spark)
    numbers = spark.range(20 * n + 100).select(F.col("id").cast("int").alias("part"))
    firsts = numbers.groupBy(F.pmod(F.hash("part"), F.lit(n)).alias("to")).agg(F.min("part").alias("part")).collect()
    return sorted(x.part for x in firsts)
