"""Post events and the tumbling windows they fall into.

Filtering and window assignment are per-row expressions and work on batch and
streaming DataFrames alike. The counts and progress are batch aggregations;
``tributary.streaming.live_windows`` has their streaming forms.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Languages and hashtags of the tracked topic.
DEFAULT_LANGUAGES = ("en",)
DEFAULT_TAGS = ("#Covid19", "#Coronavirus", "#Covid-19")
# Start of the first window of every width.
DEFAULT_ORIGIN = datetime(2026, 2, 9, 8, 0, 0, tzinfo=timezone.utc)
DEFAULT_WIDTHS = (10, 20, 30, 40)
DEFAULT_TRIALS = 15

MICROS_PER_MINUTE = 60_000_000


def origin_micros(origin: datetime) -> int:
    """Microseconds since the epoch; a naive ``origin`` is taken as UTC."""
    if origin.tzinfo is None:
        origin = origin.replace(tzinfo=timezone.utc)
    return int(origin.timestamp()) * 1_000_000 + origin.microsecond


def matches_tags(text: str = "text", tags=DEFAULT_TAGS):
    """True when some white-space-separated token equals a tag, ignoring case."""
    tokens = F.split(F.lower(F.col(text)), r"\s+")
    wanted = F.array(*[F.lit(t.lower()) for t in tags])
    return F.arrays_overlap(tokens, wanted)


def matching_posts(posts: DataFrame, languages=DEFAULT_LANGUAGES, tags=DEFAULT_TAGS) -> DataFrame:
    """Posts in ``languages`` (exact; NULL never matches) that carry a tag."""
    return posts.filter(F.col("lang").isin(list(languages)) & matches_tags("text", tags))


def as_events(posts: DataFrame) -> DataFrame:
    """``event_id, ts, user_id``: post id, arrival time and author."""
    return posts.select(F.col("post_id").alias("event_id"), F.col("received_at").alias("ts"),
                        "user_id")


def filter_posts(posts: DataFrame, languages=DEFAULT_LANGUAGES, tags=DEFAULT_TAGS) -> DataFrame:
    """Matching posts as user events, one per post id.

    Repeated deliveries of a post are identical, so any copy may stay. The
    filter runs before the de-duplication shuffle, so only matching posts
    are shuffled.
    """
    return as_events(matching_posts(posts, languages, tags).dropDuplicates(["post_id"]))


def assign_windows(events: DataFrame, origin: datetime = DEFAULT_ORIGIN,
                   widths=DEFAULT_WIDTHS, trials: int | None = DEFAULT_TRIALS) -> DataFrame:
    """One row per event and width: ``event_id, ts, user_id, width_min, trial``.

    Window ``trial`` of width W covers ``[origin + (trial-1)W, origin + trial*W)``;
    events before ``origin`` and trials beyond ``trials`` give no row.
    """
    o = origin_micros(origin)
    elapsed = F.unix_micros(F.col("ts")) - F.lit(o)
    widths_col = F.explode(F.array(*[F.lit(int(w)) for w in widths])).alias("width_min")
    exploded = events.filter(elapsed >= 0).select("event_id", "ts", "user_id", widths_col)
    trial = F.expr(f"(unix_micros(ts) - {o}) div (width_min * {MICROS_PER_MINUTE}L)") + 1
    out = exploded.select("event_id", "ts", "user_id", F.col("width_min").cast("int"),
                          trial.cast("int").alias("trial"))
    if trials is not None:
        out = out.filter(F.col("trial") <= trials)
    return out


def window_user_counts(windowed: DataFrame) -> DataFrame:
    """Events per user per window: ``width_min, trial, user_id, cnt``."""
    return windowed.groupBy("width_min", "trial", "user_id").agg(F.count(F.lit(1)).alias("cnt"))


def window_totals(windowed: DataFrame) -> DataFrame:
    """Events per window: ``width_min, trial, n``."""
    return windowed.groupBy("width_min", "trial").agg(F.count(F.lit(1)).alias("n"))


def stream_progress(events: DataFrame, origin: datetime = DEFAULT_ORIGIN,
                    every_min: int = 2) -> DataFrame:
    """Cumulative event count at every ``every_min`` minutes after ``origin``.

    Marks run up to the first one past the last event. Events are counted
    per mark bucket with a partial aggregation; only the per-mark counts
    (one row per mark, bounded by the time span) are summed in order.
    """
    o = origin_micros(origin)
    step = every_min * MICROS_PER_MINUTE
    bucket = F.expr(f"(unix_micros(ts) - {o}) div {step}L") + 1
    counts = (events.filter(F.unix_micros("ts") >= o).groupBy(bucket.alias("b"))
              .agg(F.count(F.lit(1)).alias("cnt")))
    last = events.agg(F.max(F.unix_micros("ts")).alias("last"))
    marks = last.select(F.explode(F.sequence(
        F.lit(1).cast("long"),
        F.greatest(F.expr(f"(last - {o}) div {step}L") + 1, F.lit(1).cast("long")))).alias("b"))
    running = F.sum(F.coalesce("cnt", F.lit(0))).over(Window.orderBy("b"))
    return marks.join(counts, "b", "left").select(
        (F.col("b") * every_min).cast("int").alias("elapsed_min"),
        running.cast("long").alias("total"))
