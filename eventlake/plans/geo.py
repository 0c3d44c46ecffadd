"""Event geography: paths from location points, and clusters of starting points."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.functions.cleaning import try_bigint, try_double, try_int
from eventlake.plans.inputs import curated_events
from eventlake.plans.marts import valid_point
from eventlake.sources.tables import read_table

# Mean Earth radius used for great-circle distances, in kilometres.
EARTH_RADIUS_KM = 6371.0088


def great_circle_km(lat1: F.Column, lon1: F.Column, lat2: F.Column, lon2: F.Column) -> F.Column:
    """Haversine distance between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlon = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    # Clamp rounding error above 1; NULL coordinates give a NULL distance.
    return 2 * F.lit(EARTH_RADIUS_KM) * F.asin(F.sqrt(F.when(a > 1.0, F.lit(1.0)).otherwise(a)))


def typed_locations(raw: DataFrame) -> DataFrame:
    """Location points typed by the staging rules."""
    return raw.select(try_bigint("EVENT_ID").alias("event_id"),
                      try_int("LOCATION_INDEX").alias("location_index"),
                      try_double("LATITUDE").alias("lat"), try_double("LONGITUDE").alias("lon"))


# Location points per bucket when pairing each point with its predecessor.
POINTS_PER_BUCKET = 1024


def event_location_paths(raw_locations: DataFrame, points_per_bucket: int = POINTS_PER_BUCKET) -> DataFrame:
    """Per event: valid points, bounding box and length along the path in km.

    Repeated (event, index) points count once. Each point is paired with the
    previous point of its event by ``location_index``. So that an event with
    a huge number of points is not one task, points are windowed per (event,
    index bucket); the first point of a bucket takes its predecessor from the
    last point of the nearest earlier bucket, found with a small window over
    per-bucket summaries.
    """
    pts = typed_locations(raw_locations).where(
        F.col("event_id").isNotNull() & F.col("location_index").isNotNull() & valid_point("lat", "lon"))
    pts = (pts.groupBy("event_id", "location_index").agg(F.max(F.struct("lat", "lon")).alias("p"))
           .select("event_id", "location_index", "p.lat", "p.lon")
           .withColumn("bucket", F.floor(F.col("location_index") / points_per_bucket)))
    in_bucket = Window.partitionBy("event_id", "bucket").orderBy("location_index")
    pts = pts.withColumn("plat", F.lag("lat").over(in_bucket)).withColumn("plon", F.lag("lon").over(in_bucket))
    last = (pts.groupBy("event_id", "bucket")
            .agg(F.max(F.struct("location_index", "lat", "lon")).alias("last")))
    earlier = Window.partitionBy("event_id").orderBy("bucket")
    carry = last.select("event_id", "bucket", F.lag("last").over(earlier).alias("prev_bucket_last"))
    pts = pts.join(carry, ["event_id", "bucket"])
    prev_lat = F.coalesce(F.col("plat"), F.col("prev_bucket_last.lat"))
    prev_lon = F.coalesce(F.col("plon"), F.col("prev_bucket_last.lon"))
    legs = pts.withColumn("leg", great_circle_km(prev_lat, prev_lon, F.col("lat"), F.col("lon")))
    return legs.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("points"), F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
        F.coalesce(F.sum("leg"), F.lit(0.0)).alias("path_km"))


def event_location_clusters(events: DataFrame, k: int = 12, seed: int = 7) -> DataFrame:
    """Cluster valid event starting points with k-means; one row per event with its cluster.

    The cluster centre and the point's distance from it come along, for
    drawing storm corridors.
    """
    pts = events.where(valid_point("begin_lat", "begin_lon")).select("event_id", "begin_lat", "begin_lon")
    features = VectorAssembler(inputCols=["begin_lat", "begin_lon"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(features)
    centres = features.sparkSession.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "cluster int, centre_lat double, centre_lon double")
    assigned = model.transform(features).select("event_id", "begin_lat", "begin_lon", "cluster")
    return assigned.join(F.broadcast(centres), "cluster").select(
        "event_id", "begin_lat", "begin_lon", "cluster", "centre_lat", "centre_lon",
        great_circle_km(F.col("begin_lat"), F.col("begin_lon"), F.col("centre_lat"),
                        F.col("centre_lon")).alias("km_from_centre"))


def event_location_paths_job(spark: SparkSession, root: str) -> DataFrame:
    """Per event: valid points, bounding box and length along the path in km."""
    return event_location_paths(read_table(spark, root, "storm_locations_raw"))


def event_location_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    """Cluster valid event starting points with k-means; one row per event with its cluster."""
    events = curated_events(spark, root, "begin_lat", "begin_lon")
    return event_location_clusters(events)
