"""Load on the switch: how many connections run at the same moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from dialbook.plans import warehouse as W
from dialbook.plans.billing import latest_issue

HOUR = 3600


def _seconds(time: str) -> Column:
    """Wall-clock seconds since 1970, whatever the session's time zone."""
    days = F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(time) * 3600 + F.minute(time) * 60 + F.second(time)


def _time(seconds: Column) -> Column:
    """The reverse of :func:`_seconds`."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def network_busy_hours(raw: W.RawTables) -> DataFrame:
    """Per clock hour the peak and the mean number of connections that run at once.

    Only the latest issue of a connection counts, and only with a start and a positive
    duration; one that begins as another ends does not run beside it.  Starts and ends are
    first summed per second, so an hour has at most 3,600 of them however busy the switch
    is, and each hour is swept on its own.  What runs on from earlier hours comes from the
    hours' balances: a single ordered sum over one row per hour.
    """
    started = [latest_issue(table).select("call_time", "duration")
               for table in (raw.calls, raw.voicemails, raw.customer_service)]
    runs = (started[0].unionByName(started[1]).unionByName(started[2])
            .where("call_time is not null and duration > 0")
            .select(_seconds("call_time").alias("start"), "duration")
            .withColumn("end", F.col("start") + F.col("duration")))
    change = lambda at, by: F.struct(at.alias("at"), F.lit(by).alias("by"))
    full_hour = lambda at: at - F.pmod(at, F.lit(HOUR))
    start, end = F.col("start"), F.col("end")
    # changes by 0 make every hour begin with its first second
    changes = (runs.select(F.inline(F.array(change(start, 1), change(end, -1),
                                            change(full_hour(start), 0), change(full_hour(end), 0))))
               .groupBy("at").agg(F.sum("by").alias("by")).withColumn("hour", full_hour(F.col("at"))))

    running = F.sum("by").over(Window.partitionBy("hour").orderBy("at"))
    hours = changes.withColumn("running", running).groupBy("hour").agg(
        F.sum("by").alias("balance"),
        F.max(F.struct("running", (-F.col("at")).alias("before"))).alias("peak"),
        F.sum(F.col("by") * (F.col("hour") + HOUR - F.col("at"))).alias("seconds"))
    in_order = Window.orderBy("hour")       # one row per hour of the period
    hours = hours.select(
        "hour", "peak", "seconds", F.sum("balance").over(in_order).alias("carried_on"),
        F.lead("hour").over(in_order).alias("next")).withColumn(
        "carried_in", F.coalesce(F.lag("carried_on").over(in_order), F.lit(0)))
    row = lambda hour, peak, at, mean: F.struct(
        hour.alias("hour"), peak.alias("peak_connections"), at.alias("peak_time"), mean.alias("mean_connections"))
    own = row(F.col("hour"), F.col("carried_in") + F.col("peak.running"), -F.col("peak.before"),
              (F.col("carried_in") * HOUR + F.col("seconds")) / HOUR)
    # hours in which nothing starts or ends, while connections run through them
    between = F.when((F.col("carried_on") > 0) & (F.col("next") > F.col("hour") + HOUR),
                     F.sequence(F.col("hour") + HOUR, F.col("next") - HOUR, F.lit(HOUR).cast("long")))
    quiet = F.transform(F.coalesce(between, F.array().cast("array<bigint>")), lambda hour: row(
        hour, F.col("carried_on"), hour, F.col("carried_on").cast("double")))
    return (hours.select(F.inline(F.concat(F.array(own), quiet))).where("peak_connections > 0")
            .select(_time(F.col("hour")).alias("hour"), "peak_connections",
                    _time(F.col("peak_time")).alias("peak_time"), "mean_connections").orderBy("hour"))
