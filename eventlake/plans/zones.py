"""Counties and zones that the same storm episodes strike.

An episode of m zones makes for m²/2 pairs. They are counted, never kept, and
an episode of many zones is divided into blocks: every two blocks meet in one
place, so that its pairs spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.versions import new_work_dir
from eventlake.plans.inputs import curated_events

ZONE = ("state", "cz_type", "cz_fips")
ZONES_PER_BLOCK = 100


def zones_hit_together(events: DataFrame, work_path: str, zones_per_block: int = ZONES_PER_BLOCK) -> DataFrame:
    """Pairs of zones with events in common episodes: ``episodes_together``, and each zone's own episodes.

    A zone is (upper-cased state, type, code). Events without an episode or a
    part of the zone are left out; several events of a zone in an episode count once.
    """
    hits = (events.select("episode_id", F.upper("state").alias("state"), "cz_type", "cz_fips")
            .dropna(subset=["episode_id", *ZONE]).distinct())
    hits.write.parquet(work_path)
    hits = events.sparkSession.read.parquet(work_path).select("episode_id", F.struct(*ZONE).alias("zone"))
    blocks = hits.groupBy("episode_id").agg(F.ceil(F.count(F.lit(1)) / zones_per_block).alias("blocks"),
                                            F.count(F.lit(1)).alias("zones")).where("zones > 1").drop("zones")
    hits_in_blocks = hits.join(blocks, "episode_id").withColumn("own", F.pmod(F.xxhash64("zone"), F.col("blocks")))
    met = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    left = hits_in_blocks.select("episode_id", F.col("own").alias("i"), met.alias("j"), F.col("zone").alias("a"))
    right = hits_in_blocks.select("episode_id", met.alias("i"), F.col("own").alias("j"), F.col("zone").alias("b"))
    together = (left.join(right, ["episode_id", "i", "j"]).where(F.col("a") < F.col("b"))
                .groupBy("a", "b").agg(F.count(F.lit(1)).alias("episodes_together")))
    own = hits.groupBy("zone").agg(F.count(F.lit(1)).alias("n"))
    both = (together.join(own.select(F.col("zone").alias("a"), F.col("n").alias("episodes_a")), "a")
            .join(own.select(F.col("zone").alias("b"), F.col("n").alias("episodes_b")), "b"))
    return both.select(*[F.col(f"{side}.{c}").alias(f"{c}_{side}") for side in "ab" for c in ZONE],
                       "episodes_together", "episodes_a", "episodes_b")


def zones_hit_together_job(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of counties and zones that the same episodes strike, and how often."""
    return zones_hit_together(curated_events(spark, root, "episode_id", *ZONE), new_work_dir(spark, "zone-hits"))
