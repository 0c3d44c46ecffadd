"""Text work on event narratives: term counts, phrase search, near-copy groups."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.operators.components import connected_components
from eventlake.operators.versions import work_root
from eventlake.plans.inputs import curated_events

# Any run of white space, Unicode-aware (line breaks and no-break spaces included).
_SPACES_JVM = r"(?U)\s+"
_SPACES_PY = re.compile(r"\s+")
DEFAULT_PHRASE = "quarter sized hail"

# Near-copy detection: texts are near copies when their sets of SHINGLE_WORDS
# successive words overlap by MIN_SIMILARITY (Jaccard) or more. Candidates
# share one of BANDS groups of BAND_ROWS MinHash values.
SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
BANDS = 8
BAND_ROWS = 4

# Hash buckets per event type when ranking its terms.
TERM_BUCKETS = 64


def narrative_term_counts(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent words (letter runs of 3 or more, lower-cased) per event type.

    Ranking is two-level so a type with a huge vocabulary is not one task:
    the top ``k`` is taken within each (type, hash bucket of the term), and
    the overall top ``k`` from those candidates, which always contain it.
    """
    words = (events.where(F.col("event_narrative").isNotNull() & F.col("event_type").isNotNull())
             .select(F.upper("event_type").alias("event_type"),
                     F.explode(F.regexp_extract_all("event_narrative", F.lit(r"\p{L}{3,}"), 0)).alias("w"))
             .select("event_type", F.lower("w").alias("term")))
    counts = (words.groupBy("event_type", "term").agg(F.count(F.lit(1)).alias("occurrences"))
              .withColumn("bucket", F.pmod(F.xxhash64("term"), F.lit(TERM_BUCKETS))))
    order = [F.col("occurrences").desc(), F.col("term").asc()]
    local = (counts.withColumn("r", F.row_number().over(Window.partitionBy("event_type", "bucket").orderBy(*order)))
             .where(F.col("r") <= k))
    w = Window.partitionBy("event_type").orderBy(*order)
    return (local.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("event_type", "rank", "term", "occurrences"))


def normalize_space(c: F.Column) -> F.Column:
    """Lower-case text with every run of white space as one space."""
    return F.regexp_replace(F.lower(c), _SPACES_JVM, " ")


def narrative_phrase_search(events: DataFrame, phrase: str = DEFAULT_PHRASE) -> DataFrame:
    """Events whose event or episode narrative contains ``phrase``, ignoring case and spacing."""
    needle = F.lit(_SPACES_PY.sub(" ", phrase.lower()))
    in_event = F.coalesce(F.contains(normalize_space(F.col("event_narrative")), needle), F.lit(False))
    in_episode = F.coalesce(F.contains(normalize_space(F.col("episode_narrative")), needle), F.lit(False))
    hits = events.select("event_id", "state", "event_type", "begin_date_time",
                         in_event.alias("in_event"), in_episode.alias("in_episode"))
    return hits.where(F.col("in_event") | F.col("in_episode"))


def _shingles(words: str) -> F.Column:
    """Hashes of all runs of SHINGLE_WORDS words, each once; a shorter text is one run.

    ``words`` names a column, so that a text is split once and not again for each run.
    """
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - SHINGLE_WORDS + 1))
    return F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.array_join(
        F.slice(words, i, SHINGLE_WORDS), " "))))


def _bands(shingles: str) -> F.Column:
    """One key for each band of the MinHash signature of a set of shingles."""
    def smallest(seed: int) -> F.Column:
        return F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, F.lit(seed))))

    return F.array(*[F.xxhash64(F.lit(b), *[smallest(b * BAND_ROWS + j) for j in range(BAND_ROWS)])
                     for b in range(BANDS)])


def _similar_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (band, text_id, shingles) sorted by band: links that join all similar texts of each band.

    A text is compared with every one before it, except those that links already join it to.
    """
    at, members, root = None, [], {}

    def find(text: int) -> int:
        while root[text] != text:
            root[text] = text = root[root[text]]
        return text

    for batch in batches:
        links = []
        for band, text, shingles in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if band != at:
                at, members, root = band, [], {}
            own = frozenset(shingles)
            root[text] = text
            for other, theirs in members:
                if min(len(own), len(theirs)) < MIN_SIMILARITY * max(len(own), len(theirs)) or find(other) == find(text):
                    continue
                shared = len(own & theirs)
                if shared >= MIN_SIMILARITY * (len(own) + len(theirs) - shared):
                    links.append((text, other))
                    root[find(other)] = find(text)
            members.append((text, own))
        columns = zip(*links, strict=True) if links else [[], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["text_id", "other_id"])


def similar_narrative_groups(events: DataFrame) -> DataFrame:
    """Groups of events whose narratives are copies or near-copies of one another.

    Copies that differ only in case and spacing are joined first, so a
    boilerplate text counts once from there on. Texts that share a MinHash band
    are compared with one another, unless links already join them, and linked if
    they are similar enough.
    Returns one row per event in a group of two or more: ``event_id``,
    ``group_id`` (smallest event id of the group) and ``group_size``.
    """
    texts = (events.where(F.col("event_narrative").isNotNull())
             .select("event_id", F.trim(normalize_space(F.col("event_narrative"))).alias("text"))
             .withColumn("digest", F.sha2("text", 256)))
    distinct = (texts.groupBy("digest").agg(F.min(F.struct("event_id", "text")).alias("t"))
                .select("digest", F.col("t.event_id").alias("text_id"), F.split(F.trim("t.text"), " ").alias("words"))
                .select("digest", "text_id", _shingles("words").alias("shingles"))
                .select("*", _bands("shingles").alias("bands")))
    work_root(events.sparkSession)
    distinct = distinct.checkpoint()

    banded = distinct.select("text_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    links = (banded.join(shared, "band", "left_semi").join(distinct.select("text_id", "shingles"), "text_id")
             .select("band", F.col("text_id").cast("long"), "shingles")
             .repartition("band").sortWithinPartitions("band", "text_id")
             .mapInArrow(_similar_pairs, "text_id long, other_id long"))

    components = connected_components(links, "text_id", "other_id").withColumnRenamed("id", "text_id")
    groups = distinct.select("digest", "text_id").join(components, "text_id", "left").select(
        "digest", F.coalesce("component", "text_id").alias("group_id"))
    members = texts.select("event_id", "digest").join(groups, "digest").select("event_id", "group_id")
    sizes = (members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
             .where(F.col("group_size") > 1))
    return members.join(sizes, "group_id").select("event_id", "group_id", "group_size")


def narrative_term_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """The ``k`` most frequent words (letter runs of 3 or more, lower-cased) per event type."""
    events = curated_events(spark, root, "event_type", "event_narrative")
    return narrative_term_counts(events)


def narrative_phrase_search_job(spark: SparkSession, root: str) -> DataFrame:
    """Events whose event or episode narrative contains ``phrase``, ignoring case and spacing."""
    events = curated_events(spark, root, "state", "event_type", "begin_date_time",
                            "event_narrative", "episode_narrative")
    return narrative_phrase_search(events)


def similar_narrative_groups_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of events whose narratives are copies or near-copies of one another."""
    events = curated_events(spark, root, "event_narrative")
    return similar_narrative_groups(events)
