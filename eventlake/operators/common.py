"""Small building blocks shared by the jobs: lookups and calendar keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_region(df: DataFrame, regions: DataFrame, state_col: str = "state",
                out: str = "region") -> DataFrame:
    """Add the region of each row's state (compared upper-cased); NULL when unknown."""
    lookup = regions.select(F.col("state").alias("_lookup_state"), F.col("region").alias(out))
    joined = df.join(lookup, F.upper(_c(state_col)) == F.col("_lookup_state"), "left")
    return joined.drop("_lookup_state")


def year_of(yearmonth: Column | str) -> Column:
    """The year of a ``yyyyMM`` integer: division by 100, truncated toward zero."""
    return (_c(yearmonth) / 100).cast("int")


def decade_of(yearmonth: Column | str) -> Column:
    """The year of a ``yyyyMM`` integer, rounded down to a multiple of ten."""
    return (F.floor(year_of(yearmonth) / 10) * 10).cast("int")


def month_of(yearmonth: Column | str) -> Column:
    """The month of a ``yyyyMM`` integer when it is 1 to 12, else NULL."""
    m = (_c(yearmonth) % 100).cast("int")
    return F.when((m >= 1) & (m <= 12), m)
