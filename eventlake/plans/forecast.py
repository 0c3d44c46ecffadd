"""A seasonal forecast of each region's monthly event counts.

The expected count of a month is a mix of the region's recent mean for that
month and its recent monthly level times the month's usual share of a year.
How many recent years to average and how to mix is learned from the years
before: each of a few settings forecasts them from what came earlier, and
the one with the least squared error over all regions is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.common import month_of, with_region, year_of
from eventlake.plans.inputs import curated_events, state_regions

FORECAST_YEAR = 2025
# Years whose forecasts are compared, numbers of years to average, and weights of the usual season.
TRIAL_YEARS = 8
AVERAGED_YEARS = (3, 5, 8, 12)
SEASON_WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)


def monthly_counts(events: DataFrame, regions: DataFrame) -> DataFrame:
    """(region, year, month, n) of events in known regions; months without events have no row."""
    located = with_region(events, regions).where(F.col("region").isNotNull())
    return (located.groupBy("region", year_of("begin_yearmonth").alias("year"), month_of("begin_yearmonth").alias("month"))
            .agg(F.count(F.lit(1)).alias("n")).where(F.col("year").isNotNull() & F.col("month").isNotNull()))


def _forecasts(counts: DataFrame, targets: DataFrame) -> DataFrame:
    """(region, month, year, averaged, weight, predicted) for each target year, from earlier years alone."""
    settings = F.explode(F.array(*[F.lit(y) for y in AVERAGED_YEARS]))
    earlier = targets.join(counts.select("region", "month", F.col("year").alias("past"), "n"), ["region", "month"], "left")
    age = F.col("year") - F.col("past")
    recent = F.sum(F.when((age >= 1) & (age <= F.col("averaged")), F.col("n")).otherwise(0))
    months = (earlier.withColumn("averaged", settings).groupBy("region", "month", "year", "averaged")
              .agg((recent / F.col("averaged")).alias("mean"), F.sum(F.when(age >= 1, F.col("n")).otherwise(0)).alias("all")))
    years = months.groupBy("region", "year", "averaged").agg(F.sum("mean").alias("level"), F.sum("all").alias("total"))
    season = F.when(F.col("total") > 0, F.col("level") * F.col("all") / F.col("total")).otherwise(0.0)
    return (months.join(years, ["region", "year", "averaged"])
            .withColumn("weight", F.explode(F.array(*[F.lit(w) for w in SEASON_WEIGHTS])))
            .select("region", "month", "year", "averaged", "weight",
                    ((1 - F.col("weight")) * F.col("mean") + F.col("weight") * season).alias("predicted")))


def monthly_count_forecast(events: DataFrame, regions: DataFrame, year: int = FORECAST_YEAR) -> DataFrame:
    """(region, month, actual, predicted) for every region of the lookup and month of ``year``.

    Only events of earlier years shape ``predicted``; ``actual`` counts what
    happened, 0 if nothing did.
    """
    counts = monthly_counts(events, regions)
    grid = regions.select("region").distinct().withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    tried = F.sequence(F.lit(year - TRIAL_YEARS), F.lit(year))
    forecasts = _forecasts(counts.where(F.col("year") < year), grid.withColumn("year", F.explode(tried)))
    actual = grid.withColumn("year", F.explode(tried)).join(counts, ["region", "month", "year"], "left").select(
        "region", "month", "year", F.coalesce("n", F.lit(0)).alias("actual"))
    scored = forecasts.join(actual, ["region", "month", "year"])
    error = F.sum(F.pow(F.col("predicted") - F.col("actual"), 2))
    best = (scored.where(F.col("year") < year).groupBy("averaged", "weight").agg(error.alias("error"))
            .agg(F.min(F.struct("error", "averaged", "weight")).alias("b")).select("b.averaged", "b.weight"))
    return scored.where(F.col("year") == year).join(best, ["averaged", "weight"]).select(
        "region", F.col("month").cast("int").alias("month"), F.col("actual").cast("long").alias("actual"), "predicted")


def monthly_count_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Each region's monthly event counts of 2025: what its history lets expect, and what happened."""
    return monthly_count_forecast(curated_events(spark, root, "state", "begin_yearmonth"), state_regions(spark, root))
