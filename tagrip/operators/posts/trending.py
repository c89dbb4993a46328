"""Rising and niche rankings of tags that are trending among a small number of authors.

Both pre-aggregate by tag and author before the shuffle, so hot tags and high-volume authors
do not cause data skew.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagrip.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    TimestampLike,
    interval_hours,
    interval_micros,
    parse_time,
    time_bucket_start,
    time_literal,
    in_lookback_window,
)
from tagrip.functions.numbers import fast_round
from tagrip.functions.text import has_marker
from tagrip.operators.posts.tags import explode_mentions
from tagrip.operators.ranking import top_n, top_n_per_group

TOP_TAGS = 20
MIDNIGHTS_PER_BLOCK = 24

# Ten-day score: a mention's weight starts at 4 and decays by 1 per day. An author's total is divided
# by 0.8 for each of their first three mentions. Each author incurs a penalty of 10, and tags with
# more than 10 authors are excluded.
RISING_WINDOW = timedelta(hours=240)
FRESH_WEIGHT = 4
REPEAT_DIVISOR = 0.8
REPEATS_REWARDED = 3
AUTHOR_PENALTY = 10
MAX_AUTHORS = 10

# Three-day score: mentions are weighted by age in hours, and only tags with two to four authors qualify.
NICHE_WINDOW = timedelta(hours=72)
RECENCY_WEIGHT_SQL = "if(age <= 24, 10 * pow(1.0695D, -age), 3 - age / 24)"
NICHE_AUTHOR_RANGE = (2, 4)


def rank_rising_tags(
    posts: DataFrame,
    base_time: TimestampLike,
    lookback: timedelta = RISING_WINDOW,
    max_authors: int = MAX_AUTHORS,
    limit: int = TOP_TAGS,
) -> DataFrame:
    """Return the top cashtags, hashtags and handles by ten-day score as pos, tag, score and users."""
    recent_df = posts.where(in_lookback_window("posted_at", base_time, lookback))
    age_hours = interval_hours(time_literal(base_time) - F.col("posted_at"))
    mentions_df = explode_mentions(
        recent_df, "author", F.expr("1 AS mentions"), age_hours.alias("summed_age")
    )
    return top_n(
        _compute_ten_day_scores(mentions_df, max_authors), _ranking_order(), limit
    )


def compute_hourly_totals(posts: DataFrame) -> DataFrame:
    """Count mentions and sum their microsecond offsets into the hour, per tag, author and ``hour_start``.

    A mention's weight is linear in its age, so these two totals give the exact ten-day score at
    any hour boundary.
    """
    bucketed_df = posts.where("posted_at IS NOT NULL").withColumn(
        "hour_start", time_bucket_start(F.col("posted_at"), HOUR)
    )
    return (
        explode_mentions(
            bucketed_df,
            "author",
            "hour_start",
            interval_micros(F.expr("posted_at - hour_start")).alias("offset_us"),
        )
        .groupBy("tag", "author", "hour_start")
        .agg(F.expr("count(*) AS mentions"), F.expr("sum(offset_us) AS offset_us"))
    )


def rank_rising_tags_from_hourly(
    hourly_totals: DataFrame,
    base_time: TimestampLike,
    max_authors: int = MAX_AUTHORS,
    limit: int = TOP_TAGS,
) -> DataFrame:
    """Compute the rank_rising_tags ranking at an hour boundary, using only the output of compute_hourly_totals."""
    base_time = parse_time(base_time)
    if base_time != base_time.replace(minute=0, second=0, microsecond=0):
        raise ValueError(
            f"hourly totals can only be ranked at a full hour, not at {base_time}"
        )
    recent_df = hourly_totals.where(
        in_lookback_window("hour_start", base_time, RISING_WINDOW)
    )
    bucket_age_hours = interval_hours(time_literal(base_time) - F.col("hour_start"))
    mentions_df = recent_df.withColumn(
        "summed_age",
        F.col("mentions") * bucket_age_hours
        - F.col("offset_us") / (HOUR / MICROSECOND),
    )
    return top_n(
        _compute_ten_day_scores(mentions_df, max_authors), _ranking_order(), limit
    )


def rank_rising_tags_by_day(
    posts: DataFrame,
    first_midnight: TimestampLike,
    last_midnight: TimestampLike,
    max_authors: int = MAX_AUTHORS,
    limit: int = TOP_TAGS,
) -> DataFrame:
    """Compute the rank_rising_tags ranking for every midnight in a range, in a single pass over the posts."""
    start = parse_time(first_midnight)
    end = parse_time(last_midnight)
    if start > end or any(
        timestamp.time() != timestamp.min.time() for timestamp in (start, end)
    ):
        raise ValueError(f"expected a range of midnights, got {start} to {end}")
    in_range_df = posts.where(
        in_lookback_window("posted_at", end, end - start + RISING_WINDOW)
    )
    day_offset = interval_hours(F.col("posted_at") - time_literal(start)) / 24
    scores_df = _compute_midnight_scores(
        explode_mentions(in_range_df, "author", day_offset.alias("day")),
        (end - start).days + 1,
    )
    ranked_df = top_n_per_group(
        scores_df.where(f"users <= {max_authors:d}"),
        ["midnight"],
        _ranking_order(),
        limit,
    )
    base_time = time_literal(start) + F.lit(DAY) * F.col("midnight")
    return ranked_df.select(
        base_time.alias("base_time"), "pos", "tag", "score", "users"
    )


def score_niche_tags(
    posts: DataFrame,
    base_time: TimestampLike,
    lookback: timedelta = NICHE_WINDOW,
    author_range: tuple[int, int] = NICHE_AUTHOR_RANGE,
) -> DataFrame:
    """Score tags whose author count in the window is within ``author_range`` by summing per-author mean weights."""
    recent_df = posts.where(in_lookback_window("posted_at", base_time, lookback))
    with_age_df = recent_df.withColumn(
        "age", interval_hours(time_literal(base_time) - F.col("posted_at"))
    )
    return (
        explode_mentions(
            with_age_df, "author", F.expr(f"{RECENCY_WEIGHT_SQL} AS weight")
        )
        .groupBy("tag", "author")
        .agg(F.expr("avg(weight) AS weight"))
        .groupBy("tag")
        .agg(F.expr("sum(weight) AS score"), F.expr("count(author) AS users"))
        .where(F.col("users").between(*author_range))
    )


def rank_niche_tags(
    posts: DataFrame, base_time: TimestampLike, limit: int = TOP_TAGS
) -> DataFrame:
    """Return the top tags by three-day score as pos, tag, score and users."""
    return top_n(score_niche_tags(posts, base_time), _ranking_order(), limit)


def _compute_ten_day_scores(
    mentions: DataFrame, max_authors: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Score tags from rows of tag, author, mention count and summed mention age in hours."""
    weight_sql = f"{FRESH_WEIGHT} * sum(mentions) - sum(summed_age) / 24"
    return (
        mentions.where(has_marker(F.col("tag")))
        .groupBy(*group_cols, "tag", "author")
        .agg(
            F.expr(f"({weight_sql}) / {_repeat_divisor_sql('sum(mentions)')} AS weight")
        )
        .groupBy(*group_cols, "tag")
        .agg(
            F.expr(f"sum(weight) - {AUTHOR_PENALTY} * count(author) AS score"),
            F.expr("count(author) AS users"),
        )
        .where(f"users <= {max_authors:d}")
    )


def _compute_midnight_scores(mentions: DataFrame, num_midnights: int) -> DataFrame:
    """Compute ten-day scores at midnights 0, 1, ... from mentions with a fractional ``day`` offset from midnight 0.

    Exploding each mention into a row for each of its ten midnights would shuffle ten times the data. Instead,
    each midnight in a block is an aggregate column, and only mentions that span two blocks are duplicated.
    """
    block_size = min(num_midnights, MIDNIGHTS_PER_BLOCK)
    window_days = RISING_WINDOW.days

    def block_id_sql(offset_days: int) -> str:
        return f"floor(least(greatest(day + {offset_days}, 0), {num_midnights - 1}) / {block_size})"

    def author_weight_sql(index: int) -> str:
        weight_sql = f"if(day < {index} AND day >= {index - window_days}, {FRESH_WEIGHT} - ({index} - day), NULL)"
        return f"sum({weight_sql}) / " + _repeat_divisor_sql(f"count({weight_sql})")

    def tag_totals_sql(index: int) -> str:
        weight_sql = f"weights[{index}]"
        return f"struct(sum({weight_sql}) AS weight, count(if(author IS NULL, NULL, {weight_sql})) AS users)"

    return (
        mentions.where(has_marker(F.col("tag")))
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence({block_id_sql(1)}, {block_id_sql(window_days)}))"
            ),
        )
        .withColumn("day", F.expr(f"day - block * {block_size}"))
        .groupBy("block", "tag", "author")
        .agg(
            F.expr(
                f"array({', '.join(map(author_weight_sql, range(block_size)))}) AS weights"
            )
        )
        .groupBy("block", "tag")
        .agg(
            F.expr(
                f"array({', '.join(map(tag_totals_sql, range(block_size)))}) AS totals"
            )
        )
        .selectExpr("block", "tag", "posexplode(totals) AS (place, total)")
        .where("total.weight IS NOT NULL")
        .selectExpr(
            f"block * {block_size} + place AS midnight",
            "tag",
            f"total.weight - {AUTHOR_PENALTY} * total.users AS score",
            "total.users",
        )
    )


def _repeat_divisor_sql(mention_count: str) -> str:
    return f"pow({REPEAT_DIVISOR}D, least({mention_count}, {REPEATS_REWARDED}))"


def _ranking_order() -> list[Column]:
    """Order by descending score, then tag. Scores are rounded so floating-point summation order cannot break ties."""
    return [fast_round(F.col("score"), 6).desc(), F.col("tag")]
