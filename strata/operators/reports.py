"""Reports over cleaned events.

All reports are ``groupBy`` aggregations with partial aggregation, so a hot
key (one user holds a large share of all rows) is pre-aggregated inside each
task before anything is shuffled. Windows run only over already aggregated
rows (one per type and day), never over raw events.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.events import MICROS_PER_SECOND, floor_div, is_clean, is_finite, money_total, utc_date

LATE_AFTER_SECONDS = 3600
ATTRIBUTION_CHUNK_SECONDS = 3600


def daily_summary(silver: DataFrame) -> DataFrame:
    """Count and revenue per (UTC date, exact event type); NULL times form the NULL date."""
    return silver.groupBy(utc_date("event_ts").alias("event_date"), F.col("event_type")).agg(
        F.count(F.lit(1)).alias("event_count"), money_total("amount").alias("total_amount")
    )


def summary_rollup(silver: DataFrame) -> DataFrame:
    """Daily summary with per-day subtotals and a grand total in one result.

    Rows are summed per (date, type) first, so that ``rollup`` expands only
    these few sums into its three grouping levels. ``grouping_id`` tells a
    subtotal's NULL from a NULL date or type in the data.
    """
    rolled = (
        silver.groupBy(utc_date("event_ts").alias("event_date"), "event_type")
        .agg(F.count(F.lit(1)).alias("events"), F.sum("amount").alias("amount"))
        .rollup("event_date", "event_type")
        .agg(
            F.sum("events").alias("event_count"),
            money_total("amount").alias("total_amount"),
            F.grouping_id().alias("_gid"),
        )
    )
    level = F.when(F.col("_gid") == 0, "type").when(F.col("_gid") == 1, "date").otherwise("all")
    return rolled.select(
        level.alias("level"), "event_date", "event_type", "event_count", "total_amount"
    )


def summary_by_kind(silver: DataFrame, kinds: DataFrame) -> DataFrame:
    """Summary over the list of known kinds; kinds without events show zero.

    Silver is first reduced to the known kinds with a semi-join against the
    kind list (a short fixed list, broadcast), then aggregated to at most one
    row per kind, and only that is joined back to the list.
    """
    known = kinds.select("event_type", "is_revenue")
    per_kind = (
        silver.join(F.broadcast(known.select("event_type")), "event_type", "left_semi")
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("event_count"), money_total("amount").alias("total_amount"))
    )
    return known.join(per_kind, "event_type", "left").select(
        "event_type",
        "is_revenue",
        F.coalesce("event_count", F.lit(0).cast("bigint")).alias("event_count"),
        F.coalesce("total_amount", F.lit(0.0)).alias("total_amount"),
    )


def cumulative_daily_totals(silver: DataFrame) -> DataFrame:
    """Per type, each day's revenue and the running total up to that day.

    Raw rows are aggregated to one row per (type, day) first; the running sum
    is a window over those daily rows, partitioned by type. Sums stay
    unrounded until the end so the running total rounds once.
    """
    daily = (
        silver.where(F.col("event_ts").isNotNull())
        .groupBy(F.col("event_type"), utc_date("event_ts").alias("event_date"))
        .agg(F.sum("amount").alias("_day"))
    )
    upto = Window.partitionBy("event_type").orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "event_type",
        "event_date",
        F.round(F.col("_day"), 2).alias("day_amount"),
        F.round(F.sum("_day").over(upto), 2).alias("running_amount"),
    )


def late_event_report(feed: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """Per event day: rows, rows ingested more than an hour late, and the largest lag."""
    lag_micros = F.unix_micros("ingested_at") - F.unix_micros("event_ts")
    return (
        feed.where(F.col("event_ts").isNotNull())
        .select(utc_date("event_ts").alias("event_date"), lag_micros.alias("_lag"))
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count(F.when(F.col("_lag") > F.lit(late_after_seconds * 1_000_000), F.lit(1))).alias("late_rows"),
            floor_div(F.max("_lag"), 1_000_000).alias("max_lag_seconds"),
        )
    )


def daily_users_by_type(silver_feed: DataFrame, kinds=("view", "click", "purchase")) -> DataFrame:
    """Per UTC day, distinct users who viewed, clicked and purchased.

    Rows are first reduced to distinct (day, kind, user), which collapses a
    hot user to one row per day and kind inside each task, then counted.
    """
    kind = F.when(F.col("event_type").isin(*kinds), F.col("event_type"))
    distinct = (
        silver_feed.where(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
        .select(utc_date("event_ts").alias("event_date"), kind.alias("_kind"), F.col("user_id"))
        .distinct()
    )
    names = {"view": "viewers", "click": "clickers", "purchase": "buyers"}
    return distinct.groupBy("event_date").agg(
        *[F.count(F.when(F.col("_kind") == k, F.lit(1))).alias(names.get(k, k)) for k in kinds]
    )


def user_summary(silver_feed: DataFrame) -> DataFrame:
    """Count and revenue per user; NULL users form one group."""
    return silver_feed.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("event_count"), money_total("amount").alias("total_amount")
    )


def top_users(silver_feed: DataFrame, k: int = 10) -> DataFrame:
    """Users whose rank (1 + users with a strictly larger count) is at most ``k``.

    Ranks need no global window over all users: per-user counts are
    aggregated once and checkpointed to the shared checkpoint folder, the
    ``k``-th largest count is read with a distributed top-k (at most ``k``
    rows reach the driver), every user at or above it is kept, and ranks come
    from the at most ``k`` distinct counts among those users, a bounded table
    that is safe to broadcast.
    """
    from strata.plans.tables import ensure_checkpoint_dir

    ensure_checkpoint_dir(silver_feed.sparkSession)
    counts = (
        silver_feed.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("event_count"))
        .checkpoint()
    )
    top = counts.orderBy(F.col("event_count").desc()).limit(k).collect()
    if not top:
        return counts.select("user_id", "event_count", F.lit(None).cast("int").alias("user_rank")).limit(0)
    cutoff = min(r["event_count"] for r in top)
    kept = counts.where(F.col("event_count") >= F.lit(cutoff))
    per_count = kept.groupBy("event_count").agg(F.count(F.lit(1)).alias("_users"))
    above = Window.orderBy(F.col("event_count").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_count.select(
        "event_count",
        (F.coalesce(F.sum("_users").over(above), F.lit(0)) + F.lit(1)).cast("int").alias("user_rank"),
    )
    return kept.join(F.broadcast(ranks), "event_count").select("user_id", "event_count", "user_rank")


def approx_distinct_users_daily(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per UTC day (NULL users ignored)."""
    return (
        feed.where(F.col("event_ts").isNotNull())
        .groupBy(utc_date("event_ts").alias("event_date"))
        .agg(F.approx_count_distinct("user_id", rsd).alias("users_estimate"))
    )


def amount_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of finite amounts per type.

    ``percentile_approx`` keeps a mergeable sketch per group, so it is a
    normal partial aggregation. Rank error is at most ``1/accuracy`` of the
    group size. NaN and infinite amounts are left out; a type with none left
    gets NULL quantiles.
    """
    finite = F.when(is_finite("amount"), F.col("amount"))
    q = F.percentile_approx(finite, [0.5, 0.9, 0.99], accuracy)
    return silver.groupBy("event_type").agg(q.alias("_q")).select(
        "event_type",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def stratified_sample(
    df: DataFrame,
    row: list[str],
    by: str = "event_type",
    fraction: float = 0.01,
    seed: int = 17,
    fractions: Mapping[str, float] | None = None,
) -> DataFrame:
    """Keep each row independently with its stratum's probability.

    Every stratum uses ``fraction`` unless ``fractions`` names its own. The
    draw is a hash of ``seed`` and the columns ``row`` that identify a stored
    row, so the same seed keeps the same rows however Spark splits the files;
    no stratum is collected or counted first.
    """
    p = F.lit(float(fraction))
    if fractions:
        lookup = F.create_map(*[x for k, v in fractions.items() for x in (F.lit(k), F.lit(float(v)))])
        p = F.coalesce(lookup[F.col(by)], p)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *row), 11) / F.lit(float(1 << 53))
    return df.where(draw < p)


def silver_of(feed: DataFrame) -> DataFrame:
    """Silver over any frame with ``amount`` and ``event_type``, other columns kept."""
    return feed.where(is_clean())


def conversion_funnel(feed: DataFrame) -> DataFrame:
    """Users by the UTC day of their first view: how many there are, how many
    clicked later than that view, and how many bought later than such a click.

    Counts cleaned events with a user and a time; events at the same instant
    are not later. One row per day on which a user entered.
    """
    rows = silver_of(feed).where("user_id is not null and event_ts is not null").select("user_id", "event_type", "event_ts")
    users = rows.groupBy("user_id").agg(
        F.min(F.when(F.col("event_type") == "view", F.col("event_ts"))).alias("viewed"),
        F.max(F.when(F.col("event_type") == "purchase", F.col("event_ts"))).alias("last_purchase"),
    ).where("viewed is not null")
    clicks = rows.where("event_type = 'click'").join(users.select("user_id", "viewed"), "user_id").where("event_ts > viewed")
    clicks = clicks.groupBy("user_id").agg(F.min("event_ts").alias("clicked"))
    return (
        users.join(clicks, "user_id", "left")
        .groupBy(utc_date("viewed").alias("first_view_date"))
        .agg(
            F.count(F.lit(1)).alias("viewers"),
            F.count("clicked").alias("clickers"),
            F.count_if(F.col("last_purchase") > F.col("clicked")).alias("buyers"),
        )
    )


def _page(props: str) -> Column:
    """The text under the key ``page`` of a text that is exactly one JSON object, else NULL."""
    mark = uuid.uuid4().hex
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(props), F.lit(f',"{mark}"]')))
    text = F.schema_of_variant(F.try_variant_get(listed, "$[0].page", "variant")) == "STRING"
    whole = F.try_variant_get(listed, "$[1]", "string") == mark
    return F.when(whole & text, F.try_variant_get(listed, "$[0].page", "string"))


def purchase_attribution(feed: DataFrame, chunk_seconds: int = ATTRIBUTION_CHUNK_SECONDS) -> DataFrame:
    """Purchases and revenue per page, each purchase counted for the page that
    its user viewed last, at the time of the purchase or any time before.

    Of views at the same time the greatest page counts. Purchases without such
    a view, user or time go to the NULL page. A user's timeline is cut into
    chunks of time: rows are ordered within their chunk only, and the last view
    before a chunk comes from one row per chunk, so a user with a large share
    of all rows is spread over many tasks.
    """
    purchase = (F.col("event_type") == "purchase") & (F.col("amount") > 0) & is_finite("amount")
    placed = F.col("user_id").isNotNull() & F.col("event_ts").isNotNull()
    pages = feed.where(placed & (F.col("event_type") == "view")).select("user_id", "event_ts", _page("props").alias("page"))
    pages = pages.where("page is not null").withColumn("amount", F.lit(None).cast("double"))
    purchases = feed.where(purchase & placed).select("user_id", "event_ts", F.lit(None).cast("string").alias("page"), "amount")
    timeline = pages.unionByName(purchases).withColumn("_chunk", floor_div(F.unix_micros("event_ts"), chunk_seconds * MICROS_PER_SECOND))

    view = F.when(F.col("page").isNotNull(), F.struct("event_ts", "page"))
    before = Window.partitionBy("user_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        timeline.groupBy("user_id", "_chunk")
        .agg(F.max(view).alias("_last"))
        .select("user_id", "_chunk", F.max("_last").over(before).alias("_earlier"))
    )
    upto = Window.partitionBy("user_id", "_chunk").orderBy("event_ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    seen = timeline.withColumn("_seen", F.max(view).over(upto)).where("amount is not null").join(earlier, ["user_id", "_chunk"])
    credited = seen.select(F.coalesce("_seen", "_earlier")["page"].alias("page"), "amount")
    unplaced = feed.where(purchase & ~placed).select(F.lit(None).cast("string").alias("page"), "amount")
    return credited.unionByName(unplaced).groupBy("page").agg(F.count(F.lit(1)).alias("purchases"), F.sum("amount").alias("revenue"))


# DuckDB statements over the input tables that state what these reports return.
DAILY_SUMMARY_SQL = """
SELECT CAST(timezone('UTC', event_ts) AS DATE) AS event_date, event_type,
       count(*) AS event_count, round(sum(amount), 2) AS total_amount
FROM event_rows
WHERE amount > 0 AND event_type IS NOT NULL
GROUP BY 1, 2
"""

SUMMARY_BY_KIND_SQL = """
SELECT k.event_type, k.is_revenue, coalesce(s.n, 0) AS event_count, coalesce(s.t, 0.0) AS total_amount
FROM event_kinds k
LEFT JOIN (
    SELECT event_type, count(*) AS n, round(sum(amount), 2) AS t
    FROM event_rows WHERE amount > 0 AND event_type IS NOT NULL GROUP BY event_type
) s ON s.event_type = k.event_type
"""

LATE_EVENTS_SQL = """
SELECT CAST(timezone('UTC', event_ts) AS DATE) AS event_date, count(*) AS total_rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(event_ts) > 3600000000) AS late_rows,
       CAST(floor(max(epoch_us(ingested_at) - epoch_us(event_ts)) / 1000000) AS BIGINT) AS max_lag_seconds
FROM event_rows
WHERE event_ts IS NOT NULL
GROUP BY 1
"""

DAILY_USERS_SQL = """
SELECT CAST(timezone('UTC', event_ts) AS DATE) AS event_date,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'view') AS viewers,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'click') AS clickers,
       count(DISTINCT user_id) FILTER (WHERE event_type = 'purchase') AS buyers
FROM event_rows
WHERE amount > 0 AND event_type IS NOT NULL AND user_id IS NOT NULL AND event_ts IS NOT NULL
GROUP BY 1
"""

USER_SUMMARY_SQL = """
SELECT user_id, count(*) AS event_count, round(sum(amount), 2) AS total_amount
FROM event_rows
WHERE amount > 0 AND event_type IS NOT NULL
GROUP BY user_id
"""

TOP_USERS_SQL = """
WITH c AS (
    SELECT user_id, count(*) AS event_count FROM event_rows
    WHERE amount > 0 AND event_type IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id
), r AS (SELECT user_id, event_count, CAST(rank() OVER (ORDER BY event_count DESC) AS INTEGER) AS user_rank FROM c)
SELECT * FROM r WHERE user_rank <= 10
"""

FUNNEL_SQL = """
WITH silver AS (
    SELECT user_id, event_type, event_ts FROM event_rows
    WHERE amount > 0 AND event_type IS NOT NULL AND user_id IS NOT NULL AND event_ts IS NOT NULL
), entered AS (
    SELECT user_id, min(event_ts) AS viewed FROM silver WHERE event_type = 'view' GROUP BY user_id
), clicked AS (
    SELECT e.user_id, min(s.event_ts) AS clicked FROM entered e JOIN silver s USING (user_id)
    WHERE s.event_type = 'click' AND s.event_ts > e.viewed GROUP BY e.user_id
)
SELECT CAST(timezone('UTC', viewed) AS DATE) AS first_view_date, count(*) AS viewers, count(clicked) AS clickers,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM silver p WHERE p.user_id = e.user_id
                                      AND p.event_type = 'purchase' AND p.event_ts > c.clicked)) AS buyers
FROM entered e LEFT JOIN clicked c USING (user_id)
GROUP BY 1
"""

ATTRIBUTION_SQL = """
WITH pages AS (
    SELECT user_id, event_ts, max(props ->> '$.page') AS page FROM event_rows
    WHERE event_type = 'view' AND user_id IS NOT NULL AND event_ts IS NOT NULL
      AND CASE WHEN json_valid(props) THEN json_type(props) = 'OBJECT' AND json_type(props, '$.page') = 'VARCHAR' END
    GROUP BY ALL
), purchases AS (
    SELECT user_id, event_ts, amount FROM event_rows WHERE event_type = 'purchase' AND amount > 0 AND isfinite(amount)
)
SELECT v.page, count(*) AS purchases, sum(p.amount) AS revenue
FROM purchases p ASOF LEFT JOIN pages v ON p.user_id = v.user_id AND p.event_ts >= v.event_ts
GROUP BY v.page
"""
