"""Learned models over curated events, trained and scored with Spark ML.

Every model holds out the events whose id is a multiple of five: they are
scored, never trained on. Features are built with ML pipeline stages that
run distributed (indexing, one-hot encoding, hashing term frequencies), and
unseen or NULL categories fall into their own bucket instead of failing.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    OneHotEncoder,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.cleaning import damage_amount
from eventlake.operators.common import month_of
from eventlake.operators.versions import work_root
from eventlake.plans.inputs import curated_events

HOLDOUT_MODULUS = 5
CATEGORICAL = ["event_type_u", "state_u", "scale_u"]
SEED = 11
# Width of the bands in which magnitudes are compared.
MAGNITUDE_BAND = 10
# Training events that one task holds at most, on average.
ROWS_PER_PART = 100_000
# Category name standing for a NULL value.
MISSING = "(none)"


def is_test(event_id: F.Column) -> F.Column:
    """Held-out events: ids that are multiples of five."""
    return F.pmod(event_id, F.lit(HOLDOUT_MODULUS)) == 0


def event_features(events: DataFrame) -> DataFrame:
    """Model inputs: upper-cased type, state and tornado scale, month and magnitude."""
    mag = F.col("magnitude")
    return events.select(
        "*",
        F.coalesce(F.upper("event_type"), F.lit(MISSING)).alias("event_type_u"),
        F.coalesce(F.upper("state"), F.lit(MISSING)).alias("state_u"),
        F.coalesce(F.upper("tor_f_scale"), F.lit(MISSING)).alias("scale_u"),
        F.coalesce(month_of("begin_yearmonth"), F.lit(0)).cast("double").alias("month_f"),
        F.when(mag.isNull() | F.isnan(mag), F.lit(0.0)).otherwise(mag).alias("magnitude_f"),
        (mag.isNull() | F.isnan(mag)).cast("double").alias("magnitude_missing"),
        F.when(mag.isNull() | F.isnan(mag), F.lit(-1.0)).otherwise(F.floor(mag / MAGNITUDE_BAND).cast("double"))
        .alias("magnitude_band"),
    )


def _feature_stages() -> list:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in CATEGORICAL],
                            outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"{c}_oh" for c in CATEGORICAL] + ["month_f", "magnitude_f", "magnitude_missing"],
        outputCol="features")
    return [*indexers, encoder, assembler]


def in_even_parts(rows: DataFrame, key: str, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Stored ``rows``, dealt anew by ``key`` if they lie in too few parts to keep each one small."""
    parts = -(-rows.count() // rows_per_part)
    return rows if rows.rdd.getNumPartitions() >= parts else rows.repartition(parts, key)


def damage_regressor(events: DataFrame) -> DataFrame:
    """Predict log10(1 + property damage) of held-out events with gradient-boosted trees.

    The model's inputs are stored once, as every stage of the training reads
    them again. A training event takes far more memory as a vector than as a
    row, so the training events are dealt by their number, not by their size.
    """
    data = event_features(events.withColumn("damage", damage_amount("damage_property_raw"))
                          .where(F.col("damage").isNotNull()))
    work_root(events.sparkSession)
    data = data.select("event_id", F.log10(F.lit(1.0) + F.col("damage").cast("double")).alias("label"), *CATEGORICAL,
                       "month_f", "magnitude_f", "magnitude_missing").checkpoint()
    train, test = data.where(~is_test(F.col("event_id"))), data.where(is_test(F.col("event_id")))
    model = Pipeline(stages=_feature_stages() + [
        GBTRegressor(featuresCol="features", labelCol="label", maxIter=40, maxDepth=5, seed=SEED)
    ]).fit(in_even_parts(train, "event_id"))
    return model.transform(test).select("event_id", F.col("label").alias("actual"),
                                        F.col("prediction").alias("predicted"))


def fatality_risk_classifier(events: DataFrame, prior_weight: float = 20.0) -> DataFrame:
    """Score held-out events by how likely they are to have caused deaths.

    Deadly events are rare, so instead of a high-variance tree model each
    categorical feature (type, state, tornado scale, month, band of
    magnitude) learns its
    death rate on the training events, shrunk toward the overall rate by
    ``prior_weight`` pseudo-events. The score is the mean of the feature
    rates of an event; unseen categories score the overall rate. Training
    is a handful of grouped counts.
    """
    deaths = F.coalesce(F.col("deaths_direct"), F.lit(0)) + F.coalesce(F.col("deaths_indirect"), F.lit(0))
    data = event_features(events).withColumn("label", (deaths > 0).cast("double"))
    train, test = data.where(~is_test(F.col("event_id"))), data.where(is_test(F.col("event_id")))
    overall = train.agg(F.avg("label")).first()[0] or 0.0
    features = [*CATEGORICAL, "month_f", "magnitude_band"]
    scored = test.select("event_id", "label", *features)
    for c in features:
        rates = (train.groupBy(c).agg(F.sum("label").alias("pos"), F.count(F.lit(1)).alias("n"))
                 .select(c, ((F.col("pos") + F.lit(prior_weight * overall))
                             / (F.col("n") + F.lit(prior_weight))).alias(f"rate_{c}")))
        scored = scored.join(rates, c, "left")
    rate_cols = [F.coalesce(F.col(f"rate_{c}"), F.lit(overall)) for c in features]
    score = sum(rate_cols[1:], rate_cols[0]) / len(rate_cols)
    return scored.select("event_id", (F.col("label") > 0).alias("label"), score.cast("double").alias("score"))


def event_type_classifier(events: DataFrame, min_confidence: float = 0.5) -> DataFrame:
    """Classify held-out events' type from their narrative text alone.

    Words are hashed into term counts and a multinomial naive Bayes model is
    trained in one distributed pass. Where its best class has a posterior
    below ``min_confidence`` the most frequent training type is predicted
    instead, so weakly informative text never does worse than that prior.
    """
    data = (events.where(F.col("event_narrative").isNotNull() & F.col("event_type").isNotNull())
            .select("event_id", "event_narrative", F.upper("event_type").alias("actual")))
    train, test = data.where(~is_test(F.col("event_id"))), data.where(is_test(F.col("event_id")))
    labels = StringIndexer(inputCol="actual", outputCol="label").fit(train)
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="event_narrative", outputCol="words", pattern=r"\W+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 16),
        NaiveBayes(featuresCol="tf", labelCol="label", modelType="multinomial"),
    ])
    model = pipeline.fit(labels.transform(train))
    scored = model.transform(test)
    # StringIndexer orders labels by frequency, so index 0 is the commonest type.
    confident = F.array_max(vector_to_array("probability")) >= min_confidence
    scored = scored.withColumn("prediction", F.when(confident, F.col("prediction")).otherwise(F.lit(0.0)))
    names = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels.labels)
    return names.transform(scored).select("event_id", "actual", "predicted")


def damage_regressor_job(spark: SparkSession, root: str) -> DataFrame:
    """Predict log10(1 + property damage) of held-out events with gradient-boosted trees."""
    events = curated_events(spark, root, "event_type", "state", "tor_f_scale", "begin_yearmonth",
                            "magnitude", "damage_property_raw")
    return damage_regressor(events)


def fatality_risk_classifier_job(spark: SparkSession, root: str) -> DataFrame:
    """Score held-out events by how likely they are to have caused deaths."""
    events = curated_events(spark, root, "event_type", "state", "tor_f_scale", "begin_yearmonth",
                            "magnitude", "deaths_direct", "deaths_indirect")
    return fatality_risk_classifier(events)


def event_type_classifier_job(spark: SparkSession, root: str) -> DataFrame:
    """Classify held-out events' type from their narrative text alone."""
    events = curated_events(spark, root, "event_type", "event_narrative")
    return event_type_classifier(events)
