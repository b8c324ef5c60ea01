"""Events on a shared time axis per host (or any other key): bursts and the last event before a row.

A key with very many events is never sorted in one task: events are ordered within
each hour, and only one row per key and hour, or per burst, is ordered over all time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _hour(at: str) -> list[Column]:
    return [F.to_date(at).alias("day"), F.hour(at).alias("hour")]


def seconds_between(start: Column, end: Column) -> Column:
    """``end`` minus ``start`` in seconds with fractions, whatever the session's time zone."""
    gap = end - start
    part = {unit: F.extract(F.lit(unit), gap).cast("double") for unit in ("DAY", "HOUR", "MINUTE", "SECOND")}
    return part["DAY"] * 86400 + part["HOUR"] * 3600 + part["MINUTE"] * 60 + part["SECOND"]


def bursts(events: DataFrame, by: str, at: str, gap_seconds: int) -> DataFrame:
    """Join successive events of a key into bursts while less than the gap lies between them.

    One row per burst: ``by``, ``burst_start``, ``burst_end`` and ``events``.  Each hour's
    events are joined first, then the hours' bursts.
    """
    gap = F.make_dt_interval(secs=F.lit(gap_seconds))

    def joined(rows: DataFrame, keys: list[str]) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy("burst_start", "burst_end")
        new = F.coalesce(F.col("burst_start") - F.lag("burst_end").over(order) >= gap, F.lit(True))
        return (
            rows.withColumn("new", new.cast("int"))
            .withColumn("number", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "number").agg(F.min("burst_start").alias("burst_start"),
                                          F.max("burst_end").alias("burst_end"), F.sum("events").alias("events"))
            .drop("number")
        )

    # Events at the same time are one row from here on.
    moments = events.groupBy(F.col(by), F.col(at).alias("burst_start"), *_hour(at)).agg(
        F.count(F.lit(1)).alias("events")).withColumn("burst_end", F.col("burst_start"))
    hourly = joined(moments, [by, "day", "hour"]).drop("day", "hour")
    return joined(hourly, [by]).select(by, "burst_start", "burst_end", "events")


def latest_before(rows: DataFrame, events: DataFrame, by: str, at: str, out: str) -> DataFrame:
    """``rows`` with ``out``: the time of the latest event of the same key strictly before each row.

    NULL where there is none.  ``events`` has the columns ``by`` and ``at`` too.
    """
    time = rows.schema[at].dataType
    both = (
        rows.select(F.struct("*").alias("row"), by, at, F.lit(None).cast(time).alias("mark"))
        .unionByName(events.select(by, at).distinct().select(
            F.lit(None).cast(rows.select(F.struct("*")).schema[0].dataType).alias("row"), by, at,
            F.col(at).alias("mark")))
        .withColumns(dict(zip(("day", "hour"), _hour(at))))
    )
    hour = [by, "day", "hour"]
    # At equal times rows come before events, so an event never counts for its own time.
    within = Window.partitionBy(*hour).orderBy(at, F.col("mark").isNotNull()).rowsBetween(
        Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(by).orderBy("day", "hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = both.groupBy(*hour).agg(F.max("mark").alias("latest")).select(
        *hour, F.max("latest").over(earlier).alias("before"))
    found = both.withColumn("own", F.max("mark").over(within)).where(F.col("row").isNotNull())
    return found.join(hours, hour, "left").select("row.*", F.coalesce("own", "before").alias(out))
