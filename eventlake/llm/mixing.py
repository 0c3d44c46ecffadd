"""Mixing sources to target weights, by thresholds on a hash instead of sorting.

Every document draws a ticket, a hash of its id. A source that should give
part of its words gives the documents with tickets below a limit, and the
limit is found from histograms: words are summed by source and ticket
range, the range in which the budget runs out is divided again, and so on
until it holds a single ticket. A document's share is then a comparison
with its source's limit; nothing is sorted and reruns agree.

The texts are read once, for their word counts. Everything after that works
on a narrow table of (source, size, ticket).

NULL or empty texts have size 0 and are taken 0 times their size. Documents
without a source form a source of their own, placed last. Rows with equal
ids share a ticket, so they are taken or left together. An empty table gives
an empty mix, and columns other than the named ones are not touched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.operators.versions import work_root
from eventlake.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3

TICKET_BITS = 60
STEP_BITS = 12

# Up to this many sources, their limits are sent to every task; with more
# they are joined by a shuffle.
BROADCAST_SOURCES = 10_000


def ticket(key: str) -> Column:
    """The document's draw: a non-negative hash of its id, ``TICKET_BITS`` wide."""
    return F.shiftrightunsigned(F.xxhash64(key), 64 - TICKET_BITS)


def word_count(text: str) -> Column:
    """Runs of anything but the six ASCII white-space characters; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    Sources in code-point order, NULL last, get ``weights`` in turn and share
    the total by weight. No target exceeds ``max_repeats`` times its source;
    what that frees is shared among the others by weight. With the sources in
    order of limit by weight, those that reach their limit come first, and the
    level all others share is the highest of the levels found along the way.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = sources.select("source", "source_size",
                              F.get(F.array(*map(F.lit, weights)), turn).cast("double").alias("weight"),
                              (F.col("source_size") * F.lit(float(max_repeats))).alias("most"))
    everyone = Window.partitionBy()
    earlier = (everyone.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, -1))
    level = ((F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0)))
             / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
    return (weighted.withColumn("level", level)
            .withColumn("level", F.max("level").over(everyone))
            .select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target")))


def source_limits(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``whole`` (times each document is taken) and ``limit`` (tickets below it: once more).

    Each step's few rows are checkpointed: the next step reads them twice.

    ``sizes`` holds (source, size, ticket). The words taken differ from the
    target by at most half of the one document at the limit.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    open_range = (targets.withColumn("whole", whole.cast("long"))
                  .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
                  .withColumn("range", F.lit(0).cast("long")).withColumn("held", F.lit(0).cast("long")))
    for shift in range(TICKET_BITS - STEP_BITS, -1, -STEP_BITS):
        within = sizes.alias("s").join(
            open_range.alias("o"),
            F.col("s.source").eqNullSafe(F.col("o.source"))
            & (F.shiftright("s.ticket", shift + STEP_BITS) == F.col("o.range")))
        histogram = (within.groupBy("o.source", F.shiftright("s.ticket", shift).alias("part"))
                     .agg(F.sum("s.size").alias("words"), F.first("o.rest").alias("budget")))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("part"))
        boundary = (histogram.withColumn("upto", upto).where(F.col("upto") > F.col("budget"))
                    .groupBy(F.col("source").alias("at"))
                    .agg(F.min(F.struct("part", "words", "upto")).alias("b")))
        open_range = (open_range.join(boundary, F.col("source").eqNullSafe(F.col("at"))
                                      & F.col("b").isNotNull(), "left")
                      .select("source", "source_size", "target", "whole",
                              (F.col("rest") - F.coalesce(F.col("b.upto") - F.col("b.words"), F.lit(0))).alias("rest"),
                              F.coalesce("b.part", F.lit(0)).alias("range"),
                              F.coalesce("b.words", F.lit(0)).alias("held"))
                      .checkpoint())
    nearer_with = (F.col("held") > 0) & (2 * F.col("rest") >= F.col("held"))
    return open_range.select("source", "source_size", "target", "whole",
                             (F.col("range") + nearer_with.cast("long")).alias("limit"))


def document_sizes(documents: DataFrame, key: str = "doc_id", source: str = "source",
                   text: str = "text") -> DataFrame:
    """(key, source, size, ticket) of every document, written once to the shared checkpoint folder."""
    work_root(documents.sparkSession)
    return documents.select(F.col(key).alias("key"), F.col(source).alias("source"),
                            word_count(text).alias("size"), ticket(key).alias("ticket")).checkpoint()


def _with_limits(rows: DataFrame, source: str, limits: DataFrame) -> DataFrame:
    if limits.count() <= BROADCAST_SOURCES:
        limits = F.broadcast(limits)
    return rows.join(limits.alias("limits"), F.col(source).eqNullSafe(F.col("limits.source")))


def repeats(ticket_of: Column) -> Column:
    """How often the mix takes a document, beside its source's limits."""
    return F.col("limits.whole") + (ticket_of < F.col("limits.limit")).cast("long")


def mix_documents(documents: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                  weights: tuple[float, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The mixed corpus: every row as many times as the mix takes it, with its own columns.

    The texts stay where they are; only the limits of the sources travel.
    """
    sizes = document_sizes(documents, key, source, text)
    limits = source_limits(sizes, source_targets(sizes, weights, max_repeats))
    rows = documents.select(F.struct("*").alias("row"), F.col(source).alias("from_source"),
                            ticket(key).alias("ticket"))
    taken = _with_limits(rows, "from_source", limits).withColumn("times", repeats(F.col("ticket")))
    return taken.where("times > 0").select("row", F.explode(F.array_repeat(F.lit(0), F.col("times").cast("int")))
                                           ).select("row.*")


def source_mix_job(spark: SparkSession, root: str) -> DataFrame:
    """The words each document adds to a corpus mixed to the standard source weights."""
    sizes = document_sizes(read_table(spark, root, "documents"))
    limits = source_limits(sizes, source_targets(sizes))
    return _with_limits(sizes.withColumnRenamed("source", "from_source"), "from_source", limits).select(
        F.col("key").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * repeats(F.col("ticket"))).alias("taken"))
