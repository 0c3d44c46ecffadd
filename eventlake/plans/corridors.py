"""Storm corridors: clusters of event starting points on the sphere, with their types and damage.

Points are unit vectors, so clusters and distances know no edge at 180 degrees
of longitude and no squeeze towards the poles.
"""

from __future__ import annotations

from math import asin, atan2, cos, degrees, radians, sin

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.functions.cleaning import damage_amount
from eventlake.operators.versions import new_work_dir
from eventlake.plans.inputs import curated_events
from eventlake.plans.marts import DAMAGE_SUM, valid_point

CORRIDORS, FEWEST = 24, 8
TOP_TYPES = 3


def unit_vector(lat: Column, lon: Column) -> list[Column]:
    """The point of the unit sphere at a latitude and longitude in degrees."""
    la, lo = F.radians(lat), F.radians(lon)
    return [F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)]


def corridor_centres(points: DataFrame, corridors: int = CORRIDORS, seed: int = 7) -> list[tuple[float, float]]:
    """(latitude, longitude) of at most ``corridors`` centres of the points (lat, lon).

    Fewer than ``FEWEST`` different points are their own centres.
    """
    places = points.groupBy("lat", "lon").agg(F.count(F.lit(1)).cast("double").alias("events"))
    some = places.select("lat", "lon").limit(FEWEST).collect()
    if len(some) < FEWEST:
        return [(r.lat, r.lon) for r in some]
    features = places.withColumn("features", array_to_vector(F.array(*unit_vector(F.col("lat"), F.col("lon")))))
    model = KMeans(k=corridors, seed=seed, distanceMeasure="cosine", weightCol="events", maxIter=30).fit(features)
    return [(degrees(asin(max(-1.0, min(1.0, z / (x * x + y * y + z * z) ** 0.5)))), degrees(atan2(y, x)))
            for x, y, z in (map(float, c) for c in model.clusterCenters())]


def nearest_centre(lat: Column, lon: Column, centres: list[tuple[float, float]]) -> Column:
    """The number of the centre nearest by great-circle distance, which grows with the straight one."""
    point = unit_vector(lat, lon)
    options = []
    for number, (la, lo) in enumerate(centres):
        at = (cos(radians(la)) * cos(radians(lo)), cos(radians(la)) * sin(radians(lo)), sin(radians(la)))
        distance = sum(((p - c) * (p - c) for p, c in zip(point, at, strict=True)), F.lit(0.0))
        options.append(F.struct(distance.alias("distance"), F.lit(number).alias("number")))
    return F.array_min(F.array(*options))["number"]


def storm_corridor_summary(events: DataFrame, work_path: str, corridors: int = CORRIDORS) -> DataFrame:
    """Per corridor: its centre, events, three most frequent types and total damage.

    Events without a valid starting point are left out. Narrow rows are
    written under ``work_path`` once, as clustering reads them several times.
    """
    spark = events.sparkSession
    (events.where(valid_point("begin_lat", "begin_lon"))
     .select(F.col("begin_lat").alias("lat"), F.col("begin_lon").alias("lon"), F.upper("event_type").alias("event_type"),
             damage_amount("damage_property_raw").alias("property"), damage_amount("damage_crops_raw").alias("crops"))
     .write.parquet(work_path))
    points = spark.read.parquet(work_path)
    centres = corridor_centres(points, corridors)
    table = spark.createDataFrame([(i, *c) for i, c in enumerate(centres)],
                                  "cluster_id int, centre_lat double, centre_lon double")
    cluster = nearest_centre(F.col("lat"), F.col("lon"), centres) if centres else F.lit(None).cast("int")
    by_type = points.withColumn("cluster_id", cluster).groupBy("cluster_id", "event_type").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("property"), F.lit(0)).alias("property"),
        F.coalesce(F.sum("crops"), F.lit(0)).alias("crops"))
    order = Window.partitionBy("cluster_id").orderBy(F.col("event_type").isNull(), F.col("n").desc(), "event_type")
    place = F.row_number().over(order)
    top = F.when((F.col("place") <= TOP_TYPES) & F.col("event_type").isNotNull(), F.struct("place", "event_type"))
    return (by_type.withColumn("place", place).groupBy("cluster_id")
            .agg(F.sum("n").alias("events"), F.sort_array(F.collect_list(top)).alias("top"),
                 F.sum("property").cast(DAMAGE_SUM).alias("damage_property"), F.sum("crops").cast(DAMAGE_SUM).alias("damage_crops"))
            .join(table, "cluster_id")
            .select("cluster_id", "centre_lat", "centre_lon", "events",
                    F.transform("top", lambda t: t["event_type"]).alias("top_event_types"), "damage_property", "damage_crops"))


def storm_corridor_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Each geographic storm corridor with its events, dominant event types and damage."""
    events = curated_events(spark, root, "begin_lat", "begin_lon", "event_type", "damage_property_raw", "damage_crops_raw")
    return storm_corridor_summary(events, new_work_dir(spark, "corridor-points"))
