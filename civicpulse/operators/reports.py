"""Sentiment-rate reports: shares of flagged comments overall and per group.

Every report is a mean of 0/1 flags with a row count.  Aggregations are partial on the
map side, so a group holding a large share of all rows (a megathread, a popular flair,
one busy day) costs no more than any other group.  NULL keys form their own group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicpulse.functions.scalar import local_day, map_intensity, utc_day


def rates(scored: DataFrame, *keys) -> DataFrame:
    """``keys`` plus rows, average_pos and average_neg; with no key, one row overall."""
    aggs = [
        F.count(F.lit(1)).alias("rows"),
        F.avg("positive").alias("average_pos"),
        F.avg("negative").alias("average_neg"),
    ]
    if not keys:
        return scored.agg(*aggs)
    return scored.groupBy(*keys).agg(*aggs)


def with_day(scored: DataFrame, tz: str = "UTC", time_col: str = "time_created") -> DataFrame:
    return scored.withColumn("day", local_day(time_col, tz) if tz != "UTC" else utc_day(time_col))


def overall_rates(scored: DataFrame) -> DataFrame:
    return rates(scored)


def state_rates(scored: DataFrame) -> DataFrame:
    return rates(scored, "state")


def daily_rates(scored: DataFrame, tz: str = "UTC") -> DataFrame:
    return rates(with_day(scored, tz), "day")


def comment_score_rates(scored: DataFrame) -> DataFrame:
    return rates(scored, "comments_score")


def story_score_rates(scored: DataFrame) -> DataFrame:
    return rates(scored, "story_score")


def state_day_rates(scored: DataFrame) -> DataFrame:
    return rates(with_day(scored), "state", "day")


def flag_combinations(scored: DataFrame) -> DataFrame:
    return scored.groupBy("positive", "negative").agg(F.count(F.lit(1)).alias("rows"))


REPORTS = ("overall", "state", "day", "comment_score", "story_score")


def report_groups(scored: DataFrame, *aggregates: Column, within: str | None = None) -> DataFrame:
    """``report``, ``group_value`` and `aggregates` of every group of the five reports.

    One grouping-sets aggregation computes all five from a single pass over the scored
    rows.  ``group_value`` is the key as text (days as yyyy-MM-dd, scores as integers,
    NULL for the overall row and for NULL keys).  With `within`, each group is divided further
    by that column.
    """
    base = with_day(scored).withColumns({
        "day_s": F.col("day").cast("string"),
        "cs_s": F.col("comments_score").cast("string"),
        "ss_s": F.col("story_score").cast("string"),
    })
    # A column that is in every set comes first, where it doesn't change the value of grouping_id.
    also = [within] if within else []
    grouped = base.groupingSets(
        [[*also, *keys] for keys in ([], ["state"], ["day_s"], ["cs_s"], ["ss_s"])],
        *also, "state", "day_s", "cs_s", "ss_s",
    ).agg(F.grouping_id().alias("_gid"), *aggregates)
    # grouping_id bits, most significant first: state, day_s, cs_s, ss_s (1 = rolled up)
    report = (
        F.when(F.col("_gid") == 15, "overall")
        .when(F.col("_gid") == 7, "state")
        .when(F.col("_gid") == 11, "day")
        .when(F.col("_gid") == 13, "comment_score")
        .when(F.col("_gid") == 14, "story_score")
    )
    value = (
        F.when(F.col("_gid") == 7, F.col("state"))
        .when(F.col("_gid") == 11, F.col("day_s"))
        .when(F.col("_gid") == 13, F.col("cs_s"))
        .when(F.col("_gid") == 14, F.col("ss_s"))
    )
    made = [c for c in grouped.columns if c not in ("state", "day_s", "cs_s", "ss_s", "_gid")]
    return grouped.select(report.alias("report"), value.alias("group_value"), *made)


def all_reports(scored: DataFrame) -> DataFrame:
    """The five reports in one long table: report, group_value, rows, average_pos, average_neg."""
    found = report_groups(
        scored, F.count(F.lit(1)).alias("rows"),
        F.avg("positive").alias("average_pos"), F.avg("negative").alias("average_neg"),
    )
    # Without scored rows there is no overall group either; its row of zero comments is added.
    none = scored.sparkSession.createDataFrame([("overall", None, 0, None, None)], found.schema)
    return found.unionByName(none).groupBy("report", "group_value").agg(
        F.sum("rows").alias("rows"), F.max("average_pos").alias("average_pos"),
        F.max("average_neg").alias("average_neg"),
    )


def split_reports(long_table: DataFrame) -> dict[str, DataFrame]:
    """The long report table back as five typed reports keyed by report name."""
    keys = {
        "state": F.col("group_value").alias("state"),
        "day": F.col("group_value").cast("date").alias("day"),
        "comment_score": F.col("group_value").cast("bigint").alias("comments_score"),
        "story_score": F.col("group_value").cast("bigint").alias("story_score"),
    }
    out = {}
    for name in REPORTS:
        part = long_table.where(F.col("report") == name)
        cols = ([keys[name]] if name in keys else []) + ["rows", "average_pos", "average_neg"]
        out[name] = part.select(*cols)
    return out


def merge_polarities(pos: DataFrame, neg: DataFrame, key: str) -> DataFrame:
    """Put a positive and a negative report side by side on `key`.

    A full outer join on a NULL-safe key keeps a key present in either report.
    """
    p = pos.select(F.col(key).alias("_kp"), "average_pos")
    n = neg.select(F.col(key).alias("_kn"), "average_neg")
    joined = p.join(n, p["_kp"].eqNullSafe(n["_kn"]), "full")
    return joined.select(
        F.coalesce("_kp", "_kn").alias(key), "average_pos", "average_neg"
    )


def daily_series(daily: DataFrame) -> DataFrame:
    """The line-chart series: one dated row per day with both rates, in date order."""
    return daily.select(
        F.col("day").alias("date"),
        F.col("average_pos").alias("Positive"),
        F.col("average_neg").alias("Negative"),
    ).orderBy("date")


def score_scatter(story: DataFrame, comment: DataFrame) -> DataFrame:
    """Scatter data: rates per story score and per comment score, with the axis named."""
    s = merge_polarities(
        story.select("story_score", "average_pos"),
        story.select("story_score", "average_neg"),
        "story_score",
    )
    c = merge_polarities(
        comment.select("comments_score", "average_pos"),
        comment.select("comments_score", "average_neg"),
        "comments_score",
    )
    return s.select(
        F.lit("story_score").alias("axis"), F.col("story_score").alias("score"),
        "average_pos", "average_neg",
    ).unionByName(
        c.select(
            F.lit("comment_score").alias("axis"), F.col("comments_score").alias("score"),
            "average_pos", "average_neg",
        )
    )


def region_map(regions: DataFrame, state_report: DataFrame) -> DataFrame:
    """Rates for each mapped (non-excluded) region, matched by exact flair name.

    Flairs that name no region drop out; a region without comments keeps rows 0 and NULL
    rates.  Intensities use the map scale 1 - sqrt(rate) with minimum 0 and maximum 1.
    """
    mapped = mapped_regions(regions).select("name")
    r = state_report.select(F.col("state").alias("name"), "rows", "average_pos", "average_neg")
    return mapped.join(r, "name", "left").select(
        "name",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        "average_pos",
        "average_neg",
        map_intensity("average_pos").alias("intensity_pos"),
        map_intensity("average_neg").alias("intensity_neg"),
    )


def mapped_regions(regions: DataFrame) -> DataFrame:
    """Regions drawn on the map: those not flagged as excluded."""
    return regions.where(~F.col("excluded"))


def clean_report_dates(report: DataFrame, key_col: str = "day") -> DataFrame:
    """Parse text ``yyyyMMdd`` keys of an imported daily report; drop keys that are no date."""
    from civicpulse.functions.scalar import parse_day_key

    return (
        report.withColumn("date", parse_day_key(key_col))
        .where(F.col("date").isNotNull())
        .select(
            "date",
            F.col("average_pos").alias("Positive"),
            F.col("average_neg").alias("Negative"),
        )
    )


def week_start(day_col: str = "day"):
    """Monday of the ISO week holding a date."""
    d = F.col(day_col)
    return F.date_sub(d, (F.dayofweek(d) + F.lit(5)) % F.lit(7))


def weekly_rates(scored: DataFrame) -> DataFrame:
    return rates(with_day(scored).withColumn("week", week_start("day")), "week")


def wilson_bounds(rate, n, z: float = 1.959963984540054):
    """Lower and upper Wilson score bounds of a share `rate` observed over `n` rows."""
    r, n = F.col(rate), F.col(n).cast("double")
    centre = (r + F.lit(z * z) / (F.lit(2.0) * n)) / (F.lit(1.0) + F.lit(z * z) / n)
    half = (F.lit(z) / (F.lit(1.0) + F.lit(z * z) / n)) * F.sqrt(
        r * (F.lit(1.0) - r) / n + F.lit(z * z) / (F.lit(4.0) * n * n)
    )
    return centre - half, centre + half


def with_intervals(report: DataFrame) -> DataFrame:
    """Add 95% Wilson intervals for both rates, so small groups are not over-read."""
    pos_lo, pos_hi = wilson_bounds("average_pos", "rows")
    neg_lo, neg_hi = wilson_bounds("average_neg", "rows")
    return report.select(
        "*",
        pos_lo.alias("pos_low"), pos_hi.alias("pos_high"),
        neg_lo.alias("neg_low"), neg_hi.alias("neg_high"),
    )


def region_map_normalised(regions: DataFrame, scored: DataFrame) -> DataFrame:
    """As :func:`region_map`, but a flair matches a region after trimming surrounding
    spaces and lower-casing both, so ``' upper calica '`` counts for ``Upper Calica``."""
    flair = F.lower(F.trim(F.col("state")))
    by_flair = rates(scored.withColumn("_flair", flair), "_flair")
    mapped = mapped_regions(regions).select("name", F.lower(F.col("name")).alias("_flair"))
    return mapped.join(by_flair, "_flair", "left").select(
        "name",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        "average_pos",
        "average_neg",
        map_intensity("average_pos").alias("intensity_pos"),
        map_intensity("average_neg").alias("intensity_neg"),
    )


def title_term_rates(scored: DataFrame, title_col: str = "title") -> DataFrame:
    """Rates per word of the story title: each scored comment counts once for every
    distinct title unigram of its story, so topics can be compared by comment sentiment.

    Words come from the same normaliser as comment text.  Flags are added up per title
    first, so each title is split once however many comments it has.
    """
    from civicpulse.functions.text import clean_text, unigrams_of_clean

    words = F.array_distinct(unigrams_of_clean(clean_text(title_col)))
    titles = scored.groupBy(title_col).agg(
        F.count(F.lit(1)).alias("n"), F.sum("positive").alias("pos"), F.sum("negative").alias("neg")
    )
    exploded = titles.select(F.explode_outer(words).alias("term"), "n", "pos", "neg")
    return exploded.where(F.col("term").isNotNull()).groupBy("term").agg(
        F.sum("n").alias("rows"), (F.sum("pos") / F.sum("n")).alias("average_pos"),
        (F.sum("neg") / F.sum("n")).alias("average_neg"),
    )
