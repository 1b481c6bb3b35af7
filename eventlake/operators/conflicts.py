"""Events between two actors: episodes of conflict, one event for each happening, and what follows what."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.session import materialize

MATERIAL_CONFLICT = 4


def conflict_episodes(events: DataFrame, most_days_apart: int = 7) -> DataFrame:
    """When material conflict between two countries began, peaked and ended.

    Days of conflict at most ``most_days_apart`` days apart belong to one episode.
    Directions are ignored.  ``events`` counts event ids once for each episode,
    ``peak_events`` those of the busiest day, the earliest one on a tie.

    Episodes are found among days, so a busy pair of countries costs one row a day.
    """
    fought = events.where(f"QuadClass = {MATERIAL_CONFLICT} and Actor1CountryCode <> Actor2CountryCode and SQLDATE is not null").selectExpr(
        "least(Actor1CountryCode, Actor2CountryCode) as country_a", "greatest(Actor1CountryCode, Actor2CountryCode) as country_b",
        "SQLDATE as day", "GLOBALEVENTID as id",
    )
    pair = ["country_a", "country_b"]
    ids = materialize(fought.distinct(), "conflict-events")
    days = ids.groupBy(*pair, "day").agg(F.count("id").alias("events"))
    in_order = Window.partitionBy(*pair).orderBy("day")
    begun = days.withColumn("begun", F.expr(f"if(datediff(day, lag(day) over (partition by country_a, country_b order by day)) <= {most_days_apart}, null, day)"))
    begun = materialize(begun.withColumn("start_day", F.last("begun", True).over(in_order)).drop("begun"), "conflict-days")
    episodes = begun.groupBy(*pair, "start_day").agg(
        F.max("day").alias("end_day"),
        F.count("*").alias("conflict_days"),
        F.max(F.expr("struct(events, -datediff(day, date'1970-01-01') as early, day)")).alias("peak"),
    )
    in_all = ids.join(begun.select(*pair, "day", "start_day"), [*pair, "day"]).select(*pair, "start_day", "id").distinct()
    in_all = in_all.groupBy(*pair, "start_day").agg(F.count("id").alias("events"))
    return episodes.join(in_all, [*pair, "start_day"]).selectExpr(
        *pair, "start_day", "end_day", "conflict_days", "events", "peak.day as peak_day", "peak.events as peak_events"
    )


def one_a_day(events: DataFrame) -> DataFrame:
    """Reports of the same happening merged: one row for each day, ordered pair of actors and event code.

    ``mentions`` adds up the largest count of each event id, so that an id sent again
    counts once.  Ids are merged first, which spreads a happening with very many reports.
    """
    happening = ["SQLDATE", "Actor1Code", "Actor2Code", "EventCode"]
    known = events.where("Actor1Code is not null and Actor2Code is not null and EventCode is not null")
    by_id = known.groupBy(*happening, "GLOBALEVENTID").agg(F.max("NumMentions").alias("mentions"), F.min("DATEADDED").alias("added"))
    return by_id.groupBy(*happening).agg(
        F.min("GLOBALEVENTID").alias("event_id"),
        F.count("*").alias("reports"),
        F.sum(F.coalesce("mentions", F.lit(0))).alias("mentions"),
        F.min("added").alias("first_added"),
    )


def event_sequels(events: DataFrame, days: int = 7) -> DataFrame:
    """Which kinds of events follow which between the same two countries within ``days`` days.

    An event day is a day with events between two countries, in either direction.
    ``followed`` counts the event days with ``first_code`` after which ``next_code``
    occurs; ``expected`` is that number if the pair's event days were all alike.
    The last ``days`` days of the data only serve as followers, since what comes
    after them is not known yet.

    A day of a pair is one row that holds its few root codes, so a busy pair costs one row a day.
    """
    between = events.where("EventRootCode is not null and Actor1CountryCode <> Actor2CountryCode and SQLDATE is not null").selectExpr(
        "least(Actor1CountryCode, Actor2CountryCode) as a", "greatest(Actor1CountryCode, Actor2CountryCode) as b",
        "datediff(SQLDATE, date'1970-01-01') as day", "EventRootCode as code",
    )
    event_days = between.groupBy("a", "b", "day").agg(F.collect_set("code").alias("codes"))
    coming = Window.partitionBy("a", "b").orderBy("day").rangeBetween(1, days)
    event_days = event_days.withColumn("later", F.array_distinct(F.flatten(F.collect_list("codes").over(coming))))
    event_days = materialize(event_days, "event-days")
    latest = event_days.agg(F.max("day")).first()[0]
    known = event_days.where(F.col("day") <= F.lit(latest) - days)

    first = known.select("a", "b", "later", F.explode("codes").alias("first_code"))
    followed = first.select("first_code", F.explode("later").alias("next_code")).groupBy("first_code", "next_code").agg(F.count("*").alias("followed"))
    occurrences = first.groupBy("first_code").agg(F.count("*").alias("occurrences"))
    pair_days = known.groupBy("a", "b").agg(F.count("*").alias("days"))
    shares = known.select("a", "b", F.explode("later").alias("next_code")).groupBy("a", "b", "next_code").agg(F.count("*").alias("n"))
    shares = shares.join(pair_days, ["a", "b"]).selectExpr("a", "b", "next_code", "n / days as share")
    of_pair = first.groupBy("a", "b", "first_code").agg(F.count("*").alias("n"))
    expected = of_pair.join(shares, ["a", "b"]).groupBy("first_code", "next_code").agg(F.expr("sum(n * share)").alias("expected"))
    return (
        followed.join(expected, ["first_code", "next_code"])
        .join(occurrences, "first_code")
        .selectExpr("first_code", "next_code", "occurrences", "followed", "expected", "followed / expected as lift")
    )
