"""Country and tone reports over the labelled events summary.

All reports are aggregations with partial (map-side) combining, so a country
that holds a large share of all events costs one pre-aggregated row per task
rather than a skewed shuffle.  Day-by-day reports fill gaps with generated
calendars built from per-group ranges, never from a cross join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.columns import year_month
from eventlake.session import checked_broadcast


def _month_bounds(month: str) -> tuple[dt.date, dt.date]:
    year, mon = (int(p) for p in month.split("-")[:2])
    start = dt.date(year, mon, 1)
    end = dt.date(year + (mon == 12), mon % 12 + 1, 1)
    return start, end


def labelled(summary: DataFrame) -> DataFrame:
    """Rows that name an actor-1 country label (the empty label is dropped)."""
    return summary.where(F.col("Actor1_Country") != "")


def dashboard_country_month(summary: DataFrame, month: str = "2023-04") -> DataFrame:
    """Per actor-1 label in one month: events, mentions, mean tone and Goldstein."""
    start, end = _month_bounds(month)
    return (
        summary.where((F.col("RecordDate") >= F.lit(start)) & (F.col("RecordDate") < F.lit(end)))
        .groupBy("Actor1_Country")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.sum("NumMentions").alias("mentions"),
            F.avg("AvgTone").alias("avg_tone"),
            F.avg("GoldsteinScale").alias("avg_goldstein"),
        )
    )


def top_labels(summary: DataFrame, n: int = 3) -> list[str]:
    """The ``n`` non-empty labels with most rows (ties by label); a small collect."""
    rows = (
        labelled(summary)
        .groupBy("Actor1_Country")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("Actor1_Country"))
        .limit(n)
        .collect()
    )
    return [r["Actor1_Country"] for r in rows]


def dashboard_country_compare(
    summary: DataFrame, month: str = "2023-04", countries: list[str] | None = None
) -> DataFrame:
    """Daily events, mentions and tone of chosen labels, every day of the month."""
    countries = top_labels(summary) if countries is None else countries
    start, end = _month_bounds(month)
    spark = summary.sparkSession
    # Every (day, label) of the month: a generated calendar exploded over the
    # chosen labels, so no join is needed to build the grid.
    grid = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end - dt.timedelta(days=1)))).alias("RecordDate"),
        F.array(*[F.lit(c) for c in countries]).cast("array<string>").alias("_labels"),
    ).select("RecordDate", F.explode("_labels").alias("Actor1_Country"))
    daily = (
        summary.where(
            (F.col("RecordDate") >= F.lit(start))
            & (F.col("RecordDate") < F.lit(end))
            & F.col("Actor1_Country").isin(*countries)
        )
        .groupBy("RecordDate", "Actor1_Country")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.sum("NumMentions").alias("mentions"),
            F.avg("AvgTone").alias("avg_tone"),
        )
    )
    return grid.join(daily, ["RecordDate", "Actor1_Country"], "left").select(
        "RecordDate",
        "Actor1_Country",
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("mentions", F.lit(0)).cast("bigint").alias("mentions"),
        "avg_tone",
    )


def country_daily_tone(summary: DataFrame) -> DataFrame:
    return summary.groupBy("RecordDate", "Actor1_Country").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("NumMentions").alias("mentions"),
        F.avg("AvgTone").alias("avg_tone"),
        F.avg("GoldsteinScale").alias("avg_goldstein"),
    )


def country_pair_interactions(summary: DataFrame) -> DataFrame:
    return (
        summary.where((F.col("Actor1_Country") != "") & (F.col("Actor2_Country") != ""))
        .withColumn("month", year_month("RecordDate"))
        .groupBy("month", "Actor1_Country", "Actor2_Country")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.avg("GoldsteinScale").alias("avg_goldstein"),
            F.avg("AvgTone").alias("avg_tone"),
        )
    )


def top_countries_by_mentions(summary: DataFrame, n: int = 10) -> DataFrame:
    monthly = (
        labelled(summary)
        .withColumn("month", year_month("RecordDate"))
        .groupBy("month", "Actor1_Country")
        .agg(F.coalesce(F.sum("NumMentions"), F.lit(0)).cast("bigint").alias("mentions"))
    )
    rank = F.row_number().over(
        Window.partitionBy("month").orderBy(F.col("mentions").desc(), F.col("Actor1_Country"))
    )
    return monthly.withColumn("rank", rank).where(F.col("rank") <= n).select(
        "month", F.col("rank").cast("int"), "Actor1_Country", "mentions"
    )


def _daily_counts_with_gaps(summary: DataFrame) -> DataFrame:
    """Per label and every day of its active range: events and tone sums.

    The calendar is generated per label from its own first and last day, so
    its size is the sum of the labels' ranges, never labels x all days.
    """
    daily = labelled(summary).groupBy("Actor1_Country", "RecordDate").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("AvgTone").alias("tone_sum"),
        F.count("AvgTone").alias("tone_n"),
    )
    ranges = daily.groupBy("Actor1_Country").agg(F.min("RecordDate").alias("lo"), F.max("RecordDate").alias("hi"))
    calendar = ranges.select("Actor1_Country", F.explode(F.sequence("lo", "hi")).alias("day"))
    return calendar.join(
        daily.withColumnRenamed("RecordDate", "day"), ["Actor1_Country", "day"], "left"
    ).select(
        "Actor1_Country",
        "day",
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("tone_sum", F.lit(0.0)).alias("tone_sum"),
        F.coalesce("tone_n", F.lit(0)).cast("bigint").alias("tone_n"),
    )


def tone_rolling_7day(summary: DataFrame) -> DataFrame:
    """Seven-day trailing mean tone per label, every day of its active range."""
    days = _daily_counts_with_gaps(summary)
    w = Window.partitionBy("Actor1_Country").orderBy("day").rowsBetween(-6, 0)
    tone_n = F.sum("tone_n").over(w)
    return days.select(
        "Actor1_Country",
        "day",
        "events",
        F.sum("events").over(w).cast("bigint").alias("events_7d"),
        F.when(tone_n > 0, F.sum("tone_sum").over(w) / tone_n).alias("tone_7d"),
    )


def tone_anomaly_days(summary: DataFrame, lookback: int = 28, threshold: float = 3.0) -> DataFrame:
    """Label-days whose count is ``threshold`` standard deviations above the last four weeks."""
    days = _daily_counts_with_gaps(summary)
    first = F.min("day").over(Window.partitionBy("Actor1_Country"))
    w = Window.partitionBy("Actor1_Country").orderBy("day").rowsBetween(-lookback, -1)
    c = F.col("events").cast("double")
    stats = days.select(
        "Actor1_Country",
        "day",
        "events",
        first.alias("first_day"),
        F.avg(c).over(w).alias("baseline_mean"),
        F.avg(c * c).over(w).alias("_mean_sq"),
    )
    std = F.sqrt(F.greatest(F.col("_mean_sq") - F.col("baseline_mean") ** 2, F.lit(0.0)))
    scored = stats.withColumn("baseline_std", std).withColumn(
        "z", (F.col("events") - F.col("baseline_mean")) / F.col("baseline_std")
    )
    return scored.where(
        (F.col("events") > 0)
        & (F.datediff("day", "first_day") >= lookback)
        & (F.col("baseline_std") > 1e-12)
        & (F.col("z") >= threshold)
    ).select("Actor1_Country", "day", "events", "baseline_mean", "baseline_std", "z")


def country_type_rollup(summary: DataFrame) -> DataFrame:
    """Counts and tone by (label, actor type) with label subtotals and a grand total."""
    return (
        summary.rollup("Actor1_Country", "EventType")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.avg("AvgTone").alias("avg_tone"),
            F.grouping_id().alias("_gid"),
        )
        .select(
            (F.lit(2) - F.bit_count("_gid")).cast("int").alias("level"),
            "Actor1_Country",
            "EventType",
            "events",
            "avg_tone",
        )
    )


def country_month_over_month(summary: DataFrame) -> DataFrame:
    """Monthly events and tone per label with the previous calendar month's events."""
    monthly = (
        labelled(summary)
        .withColumn("month", year_month("RecordDate"))
        .groupBy("Actor1_Country", "month")
        .agg(F.count(F.lit(1)).alias("events"), F.avg("AvgTone").alias("avg_tone"))
    )
    # Each month's count becomes the "previous" count of the next calendar month.
    next_month = F.when(F.col("month") % 100 == 12, F.col("month") + 89).otherwise(F.col("month") + 1)
    previous = monthly.select(
        "Actor1_Country", next_month.cast("int").alias("month"), F.col("events").alias("prev_events")
    )
    joined = monthly.join(previous, ["Actor1_Country", "month"], "left")
    prev = F.coalesce("prev_events", F.lit(0)).cast("bigint")
    return joined.select(
        "Actor1_Country",
        "month",
        "events",
        "avg_tone",
        prev.alias("prev_events"),
        F.when(prev > 0, (F.col("events") - prev) / prev).alias("change"),
    )


def country_top_event_types(summary: DataFrame, n: int = 3) -> DataFrame:
    counts = labelled(summary).groupBy("Actor1_Country", "EventDescription").agg(F.count(F.lit(1)).alias("events"))
    rank = F.row_number().over(
        Window.partitionBy("Actor1_Country").orderBy(F.col("events").desc(), F.col("EventDescription"))
    )
    return counts.withColumn("rank", rank).where(F.col("rank") <= n).select(
        "Actor1_Country", F.col("rank").cast("int"), "EventDescription", "events"
    )


def geo_grid_density(summary: DataFrame) -> DataFrame:
    return (
        summary.select(
            year_month("RecordDate").alias("month"),
            F.floor("ActionGeo_Lat").cast("int").alias("lat_cell"),
            F.floor("ActionGeo_Long").cast("int").alias("lon_cell"),
            "AvgTone",
        )
        .groupBy("month", "lat_cell", "lon_cell")
        .agg(F.count(F.lit(1)).alias("events"), F.avg("AvgTone").alias("avg_tone"))
    )


def bilateral_event_share(summary: DataFrame) -> DataFrame:
    bilateral = (F.col("Actor2_Country") != "") & (F.col("Actor2_Country") != F.col("Actor1_Country"))
    return (
        labelled(summary)
        .groupBy("Actor1_Country")
        .agg(F.count(F.lit(1)).alias("events"), F.count(F.when(bilateral, F.lit(1))).alias("bilateral"))
        .withColumn("share", F.col("bilateral") / F.col("events"))
    )


def actor_type_activity(summary: DataFrame) -> DataFrame:
    return (
        summary.withColumn("month", year_month("RecordDate"))
        .groupBy("month", "EventType")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.avg("GoldsteinScale").alias("avg_goldstein"),
            F.sum("NumMentions").alias("mentions"),
        )
    )


def approx_tone_quantiles(summary: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th tone percentiles per label.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges
    partial sketches, so a label with a third of all rows never needs its
    values gathered in one place; relative rank error is about 1/accuracy.
    """
    q = F.percentile_approx("AvgTone", [0.1, 0.5, 0.9], accuracy)
    return (
        labelled(summary)
        .where(F.col("AvgTone").isNotNull())
        .groupBy("Actor1_Country")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select(
            "Actor1_Country",
            "n",
            F.col("q")[0].cast("double").alias("q10"),
            F.col("q")[1].cast("double").alias("q50"),
            F.col("q")[2].cast("double").alias("q90"),
        )
    )


#: Parts of the hash range whose rows are counted to find where a stratum's sample ends.
SAMPLE_BINS = 4096


def stratified_sample(summary: DataFrame, fraction: float = 0.01, seed: int = 7, stratum: str = "Actor1_Country") -> DataFrame:
    """``fraction`` of every stratum, rounded, and at least one row of it.

    Rows are ordered by a seeded hash of their contents, and the first ones are
    taken, so a seed always gives the same sample.  Counts by hash bin tell in
    which bin a stratum's sample ends; only that bin's rows are put in order, so
    no stratum is gathered in one task.
    """
    columns = summary.columns
    keyed = summary.withColumn("_hash", F.xxhash64(F.lit(seed), *columns)).withColumn("_bin", F.pmod("_hash", F.lit(SAMPLE_BINS)))
    of_stratum = Window.partitionBy(stratum)
    counted = keyed.groupBy(stratum, "_bin").agg(F.count(F.lit(1)).alias("n")).select(
        F.col(stratum).alias("_stratum"),
        F.col("_bin").alias("_last"),
        (F.sum("n").over(of_stratum.orderBy("_bin")) - F.col("n")).alias("before"),
        "n",
        F.greatest(F.lit(1), F.round(fraction * F.sum("n").over(of_stratum))).alias("wanted"),
    )
    ends = counted.where("before < wanted and wanted <= before + n").selectExpr("_stratum", "_last", "wanted - before as _take")
    near = keyed.join(checked_broadcast(ends), F.col(stratum).eqNullSafe(F.col("_stratum")) & (F.col("_bin") <= F.col("_last")))
    inner = near.where("_bin < _last").select(*columns)
    place = F.row_number().over(of_stratum.orderBy("_hash"))
    edge = near.where("_bin = _last").withColumn("_place", place).where("_place <= _take").select(*columns)
    return inner.unionByName(edge)
