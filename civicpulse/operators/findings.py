"""Which differences between sentiment rates are real: error ranges, tests and steady periods."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpulse.functions.scalar import utc_day
from civicpulse.operators.reports import report_groups
from civicpulse.sources.snapshots import snapshot
from civicpulse.storage import scratch_dir


def error_ranges(scored: DataFrame, z: float = 1.96) -> DataFrame:
    """The five reports with the number of authors and the half-width of each rate's error range.

    `scored` needs ``author``.  An author's comments count as one opinion that is sampled together, which
    widens the range where few authors write much.  ``[deleted]`` hides many people, so each of its
    comments counts as an author.  With fewer than two authors the error is NULL.
    """
    author = F.when(F.col("author") == "[deleted]", F.concat(F.lit("deleted "), "id")).otherwise(
        F.concat(F.lit("author "), "author"))
    per_author = report_groups(
        scored.withColumn("author", author), F.count(F.lit(1)).alias("n"), F.sum("positive").alias("pos"),
        F.sum("negative").alias("neg"), within="author",
    )

    def total(a: str, b: str):
        return F.sum(F.col(a).cast("decimal(10,0)") * F.col(b).cast("decimal(10,0)")).cast("decimal(21,0)")

    groups = per_author.groupBy("report", "group_value").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("authors"), total("n", "n").alias("nn"),
        *[F.sum(k).alias(k) for k in ("pos", "neg")], *[total(k, k).alias(f"{k}2") for k in ("pos", "neg")],
        *[total(k, "n").alias(f"{k}n") for k in ("pos", "neg")],
    )

    def error(k: str) -> F.Column:
        # The sum of (k - rate * n)**2 over authors, with whole numbers as long as they may cancel out.
        rows, flagged = F.col("rows").cast("decimal(16,0)"), F.col(k).cast("decimal(16,0)")
        one = (rows * F.col(f"{k}2") - flagged * F.col(f"{k}n")).cast("double")
        two = (rows * F.col(f"{k}n") - flagged * F.col("nn")).cast("double")
        squares = F.greatest(F.lit(0.0), (one - two * F.col(k) / F.col("rows")) / F.col("rows"))
        return F.when(
            F.col("authors") > 1, z * F.sqrt(F.col("authors") / (F.col("authors") - 1) * squares) / F.col("rows"))

    found = groups.select(
        "report", "group_value", "rows", "authors", (F.col("pos") / F.col("rows")).alias("average_pos"),
        error("pos").alias("error_pos"), (F.col("neg") / F.col("rows")).alias("average_neg"), error("neg").alias("error_neg"),
    )
    # Without scored rows there is no overall group either; its row of zero comments is added.
    empty = scored.sparkSession.createDataFrame([("overall", None, 0, 0, None, None, None, None)], found.schema)
    return found.unionByName(empty).groupBy("report", "group_value").agg(*[F.max(c).alias(c) for c in found.columns[2:]])


def by_flag(counts: DataFrame, *keys: str) -> DataFrame:
    """Columns ``pos`` and ``neg`` of `counts` as two rows with ``flag`` and ``flagged``."""
    flags = "stack(2, 'positive', pos, 'negative', neg) as (flag, flagged)"
    return counts.selectExpr(*keys, "n", flags)


def adjusted(tests: DataFrame, p: str = "p") -> DataFrame:
    """`tests` with ``adjusted_p``: the share of false findings among all with at most this `p`.

    Rows are sorted by `p` across partitions, and each partition is numbered for itself.  The driver
    only sees one row per partition.  Rows with a NULL `p` are not counted and stay NULL.
    """
    spark = tests.sparkSession
    ordered = tests.where(F.col(p).isNotNull()).orderBy(p).withColumn("_at", F.monotonically_increasing_id())
    ordered = snapshot(ordered, scratch_dir(spark, "ordered_tests")).withColumn("_part", F.shiftright("_at", 33))
    local = F.col("_at") - F.shiftleft(F.col("_part"), 33) + 1
    sizes = {r["_part"]: r["n"] for r in ordered.groupBy("_part").agg(F.max(local).alias("n")).collect()}
    m, before, starts = sum(sizes.values()), 0, []
    for part in sorted(sizes):
        starts.append((part, before))
        before += sizes[part]
    starts = F.broadcast(spark.createDataFrame(starts, "_part bigint, _before bigint"))
    value = F.col(p) * m / (F.col("_before") + local)
    ranked = ordered.join(starts, "_part").withColumn("_value", value)
    least, after = {r["_part"]: r["v"] for r in ranked.groupBy("_part").agg(F.min("_value").alias("v")).collect()}, []
    later = math.inf
    for part in sorted(sizes, reverse=True):
        after.append((part, later))
        later = min(later, least[part])
    after = F.broadcast(spark.createDataFrame(after, "_part bigint, _later double"))
    rest = Window.partitionBy("_part").orderBy(F.desc("_at"))
    found = ranked.join(after, "_part").withColumn("adjusted_p", F.least("_later", F.min("_value").over(rest)))
    untested = tests.where(F.col(p).isNull()).withColumn("adjusted_p", F.lit(None).cast("double"))
    return found.select(*untested.columns).unionByName(untested)


def differing_states(scored: DataFrame, most: float = 0.05) -> DataFrame:
    """Per state and flag: whether its share differs from that of all other comments.

    A two-sided test of two shares gives ``p``; ``differs`` marks the pairs that are found when at most a
    share `most` of all findings may be false.  Pairs with fewer than five expected comments of
    either kind are not tested.
    """
    counts = snapshot(by_flag(scored.groupBy("state").agg(
        F.count(F.lit(1)).alias("n"), F.sum("positive").alias("pos"), F.sum("negative").alias("neg")
    ), "state"), scratch_dir(scored.sparkSession, "state_flags"))
    totals = counts.groupBy("flag").agg(F.sum("n").alias("all_n"), F.sum("flagged").alias("all_flagged"))
    n, all_n, q = F.col("n"), F.col("all_n"), F.col("all_flagged") / F.col("all_n")
    tested = (n * F.col("all_flagged") >= 5 * all_n) & (n * (all_n - F.col("all_flagged")) >= 5 * all_n) & (n < all_n)
    deviation = F.sqrt(q * (1 - q) * (1 / n + 1 / (all_n - n)))

    @F.pandas_udf("double")
    def two_sided(z: pd.Series) -> pd.Series:
        return z.map(lambda v: None if v is None or math.isnan(v) else math.erfc(abs(v) / math.sqrt(2)))

    rates = counts.join(F.broadcast(totals), "flag").select(
        "state", "flag", n.alias("rows"), (F.col("flagged") / n).alias("rate"),
        F.try_divide(F.col("all_flagged") - F.col("flagged"), all_n - n).alias("rest_rate"),
        F.when(tested, deviation).alias("deviation"),
    )
    p = two_sided((F.col("rate") - F.col("rest_rate")) / F.col("deviation"))
    found = adjusted(rates.withColumn("p", p).drop("deviation"))
    return found.withColumn("differs", F.coalesce(F.col("adjusted_p") <= most, F.lit(False)))


def fit(flagged: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The log-likelihood of `flagged` among `n` comments at their own rate."""
    with np.errstate(divide="ignore", invalid="ignore"):
        yes = np.where(flagged > 0, flagged * np.log(flagged / n), 0.0)
        return yes + np.where(n > flagged, (n - flagged) * np.log((n - flagged) / n), 0.0)


def periods(n: np.ndarray, flagged: np.ndarray, least: float) -> list[tuple[int, int]]:
    """First and last place of each steady period of a series of days."""
    rows, found = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (n, flagged))
    done, open_ = [], [(0, len(n))]
    while open_:
        a, b = open_.pop()
        cuts = np.arange(a + 1, b)
        gain = fit(found[cuts] - found[a], rows[cuts] - rows[a]) + fit(found[b] - found[cuts], rows[b] - rows[cuts])
        gain = gain - fit(found[b] - found[a], rows[b] - rows[a])
        # Equal gains may differ in their last digits.
        slack = 1e-9
        if len(cuts) and gain.max() >= least - slack:
            cut = int(cuts[np.flatnonzero(gain >= gain.max() - slack)[0]])
            open_ += [(a, cut), (cut, b)]
        else:
            done.append((a, b - 1))
    return sorted(done)


def sentiment_shifts(scored: DataFrame, least: float = 10.0) -> DataFrame:
    """Each state's days as periods of steady rates, per flag; a new period starts where a rate changed.

    A period is cut in two where two rates explain its days best, if they do so better by a
    log-likelihood of `least`.  Comments are added up per day first, so a state's series has as many
    rows as there are days.
    """
    daily = scored.groupBy("state", utc_day("time_created").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("positive").alias("pos"), F.sum("negative").alias("neg"))

    def split(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day", ignore_index=True)
        spans = periods(days["n"].to_numpy(), days["flagged"].to_numpy(), least)
        made = [
            (days["state"][a], days["flag"][a], days["day"][a], days["day"][b], int(part["n"].sum()),
             part["flagged"].sum() / part["n"].sum())
            for a, b in spans for part in [days[a : b + 1]]
        ]
        return pd.DataFrame(made, columns=["state", "flag", "first_day", "last_day", "rows", "rate"])

    return by_flag(daily, "state", "day").groupBy("state", "flag").applyInPandas(
        split, "state string, flag string, first_day date, last_day date, rows bigint, rate double")


# Ranks in sketches of this size are off by 0.2 % of the comments at most, about.
SKETCH_SIZE = 2_000


def score_summaries(scored: DataFrame) -> DataFrame:
    """Per UTC day and group of comments (all, positive, negative): their number and a sketch of their scores.

    Sketches have a bounded size and can be merged, also with those of later comments of the same day.
    """
    groups = F.array_compact(F.array(
        F.lit("all"), F.when(F.col("positive") == 1, F.lit("positive")), F.when(F.col("negative") == 1, F.lit("negative"))))
    rows = scored.select(utc_day("time_created").alias("day"), F.explode(groups).alias("comment_group"), "comments_score")
    return rows.groupBy("day", "comment_group").agg(
        F.count(F.lit(1)).alias("comments"), F.kll_sketch_agg_bigint("comments_score", SKETCH_SIZE).alias("scores"))


def score_spread(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """The 10 %, 50 % and 90 % points of comment scores for each of `ranges` (``first_day``, ``last_day``)."""
    days = ranges.withColumn("day", F.explode(F.sequence("first_day", "last_day")))
    within = summaries.join(days, "day")
    merged = within.groupBy("first_day", "last_day", "comment_group").agg(
        F.sum("comments").alias("comments"), F.kll_merge_agg_bigint("scores", SKETCH_SIZE).alias("scores"))
    points = {f"p{share}": F.kll_sketch_get_quantile_bigint("scores", F.lit(share / 100)) for share in (10, 50, 90)}
    return merged.select("first_day", "last_day", "comment_group", "comments", *[c.alias(n) for n, c in points.items()])
