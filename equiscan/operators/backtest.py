"""How prices moved after each snapshot, by the threshold band its metrics were in."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from equiscan.operators.bars import period_days
from equiscan.operators.price_series import positive
from equiscan.operators.screening import rate_metrics


def daily_observations(snapshots: DataFrame) -> DataFrame:
    """Each ticker's latest snapshot of each day with a usable price: ticker, day, entry and the bands."""
    banded = rate_metrics(snapshots, keep=("fetched_at", "current_price"))
    bands = [c for c in banded.columns if c.endswith("_band")]
    latest = banded.groupBy("ticker", F.to_date("fetched_at").alias("day")).agg(
        F.max_by(F.struct(F.col("current_price").alias("entry"), *bands), "fetched_at").alias("s"))
    return latest.select("ticker", "day", "s.*").filter(positive(F.col("entry")))


def with_exits(observations: DataFrame, history: DataFrame, days: int) -> DataFrame:
    """Observations that have a usable bar ``days`` later or after that, with the first such close as ``exit``.

    Bars and due dates are sorted together per ticker, latest first. Walking
    through them, the bar seen last is the one that each due date needs, so no
    pair of dates is ever compared.
    """
    due = observations.withColumn("date", F.date_add("day", days)).withColumn("is_bar", F.lit(False))
    bars = history.filter(positive(F.col("close_price"))).select(
        "ticker", "date", F.col("close_price").alias("close"), F.lit(True).alias("is_bar"))
    latest_first = Window.partitionBy("ticker").orderBy(F.desc("date"), F.desc("is_bar")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    both = due.unionByName(bars, allowMissingColumns=True)
    return both.withColumn("exit", F.last("close", ignorenulls=True).over(latest_first)) \
        .filter("NOT is_bar AND exit IS NOT NULL").drop("date", "is_bar", "close")


def band_backtest(snapshots: DataFrame, history: DataFrame, period: str = "1mo") -> DataFrame:
    """Mean return over the period after each observation, per metric and band.

    Every observation counts once under each metric; a metric it lacks is ``neutral``.
    """
    days = period_days(period)
    found = with_exits(daily_observations(snapshots), history, days)
    bands = [c for c in found.columns if c.endswith("_band")]
    long = found.select("entry", "exit", F.inline(F.array(*[
        F.struct(F.lit(c.removesuffix("_band")).alias("metric"), F.col(c).alias("band")) for c in bands])))
    return long.groupBy("metric", "band").agg(
        F.count("*").alias("observations"),
        F.avg((F.col("exit") / F.col("entry") - 1) * 100).alias("mean_return_pct"),
        F.avg((F.col("exit") >= F.col("entry")).cast("double")).alias("up_share"))
