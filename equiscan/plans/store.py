"""The table store: versioned ``stocks``, append-only ``price_history``, quarantine tables.

Layout under the store root::

    stocks/v00000001/ ...           one folder per version; the highest committed one is current
    ownership_history/, fundamentals_history/   versions likewise
    price_history/month=YYYY-MM-01/  appended files, partitioned by month of the bar
    quarantine/<name>/               rejected rows, appended with the run time

Plain Parquet has no ``MERGE``, so a replacement writes a whole new version
folder; the Parquet commit writes ``_SUCCESS`` last, and readers only take a
version that has it. One writer per store is assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from equiscan import schemas
from equiscan.session import new_run_dir
from equiscan.sources.tables import empty, path_exists

_VERSION_PREFIX = "v"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


class Store:
    """A store of the four declared tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, stocks_seed: str | None = None):
        """``stocks_seed`` names a Parquet table read as ``stocks`` until a version is written."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.stocks_seed = stocks_seed

    # ---- paths
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _versions(self, name: str) -> list[int]:
        base = self.path(name)
        if not path_exists(self.spark, base):
            return []
        fs, p = _fs(self.spark, base)
        out = []
        for st in fs.listStatus(p):
            n = st.getPath().getName()
            if st.isDirectory() and n.startswith(_VERSION_PREFIX) and n[1:].isdigit():
                if fs.exists(st.getPath().suffix("/_SUCCESS")):
                    out.append(int(n[1:]))
        return sorted(out)

    # ---- reads
    def read(self, name: str) -> DataFrame:
        """A stored table with its declared schema; a table with no data reads as empty."""
        if name not in schemas.STORE_TABLES:
            raise ValueError(f"unknown stored table {name!r}; expected one of "
                             f"{', '.join(schemas.STORE_TABLES)}")
        if name == "stocks":
            return self.stocks()
        if name == "price_history":
            return self.price_history()
        return self.period_history(name)

    def _current_version(self, name: str, schema: T.StructType) -> DataFrame | None:
        """The current version of a table, or None before the first is written."""
        versions = self._versions(name)
        if not versions:
            return None
        return self.spark.read.schema(schema).parquet(f"{self.path(name)}/{_VERSION_PREFIX}{versions[-1]:08d}")

    def _write_version(self, name: str, rows: DataFrame) -> None:
        version = max(self._versions(name), default=0) + 1
        rows.write.mode("errorifexists").parquet(f"{self.path(name)}/{_VERSION_PREFIX}{version:08d}")

    def stocks(self) -> DataFrame:
        read_schema = schemas.LANDED["stock_snapshots"]
        df = self._current_version("stocks", read_schema)
        if df is None and self.stocks_seed and path_exists(self.spark, self.stocks_seed):
            df = self.spark.read.schema(read_schema).parquet(self.stocks_seed)
        return empty(self.spark, schemas.STOCKS) if df is None else df.select(*schemas.STOCK_NAMES)

    def period_history(self, name: str, with_fetch: bool = False) -> DataFrame:
        """A table with one row per ticker and period; ``with_fetch`` adds the fetch that each row is from."""
        schema = schemas.STORE_TABLES[name]
        if with_fetch:
            schema = T.StructType([*schema.fields, T.StructField("fetched_at", T.TimestampNTZType())])
        df = self._current_version(name, schema)
        return empty(self.spark, schema) if df is None else df

    def price_history(self, with_month: bool = False) -> DataFrame:
        """The stored bars; ``with_month`` keeps the folder column, by which date windows skip old months."""
        path = self.path("price_history")
        schema = T.StructType([*schemas.PRICE_HISTORY.fields, T.StructField("month", T.DateType())])
        rows = self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else empty(self.spark, schema)
        return rows.select(*schemas.PRICE_NAMES, *["month"] * with_month)

    # ---- writes
    def write_stocks(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as the next version of stocks and return the new current table."""
        self._write_version("stocks", rows.select(*schemas.STOCK_NAMES))
        return self.stocks()

    def merge_period_history(self, name: str, rows: DataFrame) -> DataFrame:
        """Add rows (with their ``fetched_at``) to a table with one row per ticker and period.

        A stored row is replaced only by one of a later fetch, so the order in
        which fetches arrive does not matter. When nothing is newer, no version
        is written.
        """
        keys = schemas.STORE_TABLES[name].names[:2]
        # Kept first, because the rows are needed twice and the stored table is read meanwhile.
        path = new_run_dir(self.spark, name)
        rows.write.parquet(path)
        rows = self.spark.read.schema(rows.schema).parquet(path)
        stored = self.period_history(name, with_fetch=True)
        newer = rows.join(stored.select(*keys, F.col("fetched_at").alias("had")), keys, "left") \
            .filter("had IS NULL OR fetched_at > had").drop("had")
        if not newer.isEmpty():
            kept = stored.join(newer.select(*keys), keys, "left_anti")
            self._write_version(name, kept.unionByName(newer))
        return self.period_history(name)

    def append_price_history(self, bars: DataFrame) -> None:
        """Append bar rows, clustered by month and sorted by (ticker, date) inside each file."""
        out = bars.select(*schemas.PRICE_NAMES).withColumn("month", F.trunc("date", "month"))
        # Rebalancing gathers each month in as few files as its size allows.
        out.hint("rebalance", "month").sortWithinPartitions("month", "ticker", "date") \
            .write.mode("append").partitionBy("month").parquet(self.path("price_history"))

    def write_quarantine(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rejected rows to a quarantine table and return what it now holds."""
        path = self.path(f"quarantine/{name}")
        rows.write.mode("append").parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)


# Reference SQL (DuckDB dialect): the stored stocks table read from an exported snapshot table.
LOAD_STOCKS_SQL = "SELECT * FROM stock_snapshots"
