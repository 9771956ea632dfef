"""Monthly invoices that stay as they were sent.

An invoice covers what the switch recorded before its month ended.  A connection is
charged on the invoice of the month in which it was first recorded.  If a later record
corrects it, the difference is settled on the invoice of that later month.
"""

from __future__ import annotations

import datetime as dt
from functools import cache, reduce

from pyspark.sql import DataFrame, functions as F

from dialbook.plans import warehouse as W
from dialbook.plans.reports import month_starts
from dialbook.session import run_folder
from dialbook.sources.sinks import stored_table, table_materialize


def _recorded(raw: W.RawTables) -> DataFrame:
    """All connection records with their source table and the time of recording."""
    typed = lambda table: table.withColumnRenamed("call_type_id", "call_type")
    sources = {"calls": W.call_classify(raw.calls), "voicemails": typed(raw.voicemails),
               "customer_service": typed(raw.customer_service)}
    return reduce(DataFrame.unionByName, [df.withColumn("source", F.lit(name)) for name, df in sources.items()])


def invoices(wh: W.Warehouse, months: list[dt.date]) -> DataFrame:
    """One invoice per number and month for what was recorded in each of ``months`` (first days, in order, without gaps).

    ``charges`` are the costs of connections first recorded then, ``late_charges`` those of
    them that took place in an earlier month, ``corrections`` the changes to connections of
    former invoices.  An invoice doesn't look at records of later months, so it never changes.
    """
    starts = [F.lit(month).cast("timestamp_ntz") for month in months]
    ends = [*starts[1:], F.add_months(F.lit(months[-1]), 1).cast("timestamp_ntz")]
    at, record = F.col("recorded_at"), F.struct("recorded_at", "phone_number", "call_time", "duration", "call_type")
    # maxima, so that the records of one connection are combined before the shuffle
    states = (_recorded(wh.raw).where(at < ends[-1]).groupBy("source", "connection_id").agg(
        F.max(F.when(at < starts[0], record)).alias("earlier"),
        *[F.max(F.when((at >= start) & (at < end), record)).alias(f"month_{n}")
          for n, (start, end) in enumerate(zip(starts, ends))]))
    entries = []
    for n, month in enumerate(months):
        now, before = F.col(f"month_{n}"), F.coalesce(*[f"month_{m}" for m in reversed(range(n))], "earlier")
        for state, sign in (now, 1), (F.when(now.isNotNull(), before), -1):
            entries.append(F.struct(F.lit(month).alias("invoice_month"), state.alias("record"),
                                    F.lit(sign).alias("sign"), before.isNull().alias("new")))
    entries = (states.select("connection_id", F.inline(F.array(*entries)))
               .where("record is not null").select("connection_id", "invoice_month", "sign", "new", "record.*"))
    contracted = W.contracted_connections(entries, wh.current, W.calling_hot_keys(wh.raw), dedup=False)
    cost = F.coalesce("total_cost", F.lit(0)) * F.col("sign")
    late = F.col("call_time") < F.col("invoice_month").cast("timestamp_ntz")
    total = lambda amount: F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,2)")
    sums = W.price(contracted, wh.raw.call_rates).groupBy("phone_number", "invoice_month").agg(
        total(F.when(F.col("new"), cost)).alias("charges"),
        total(F.when(F.col("new") & late, cost)).alias("late_charges"),
        total(F.when(~F.col("new"), cost)).alias("corrections"))
    return sums.where("charges <> 0 or corrections <> 0").withColumn(
        "total", (F.col("charges") + F.col("corrections")).cast("decimal(28,2)"))


def close_months(wh: W.Warehouse, folder: str, until: dt.date | None = None) -> DataFrame:
    """Write the invoices of every month up to ``until`` below ``folder``, and return them all.

    Months begin with that of the first record; ``until`` defaults to that of the last.  A
    month whose invoices are stored is closed: it is read, never computed again.  The open
    months are computed in one pass over the records.
    """
    spark = wh.current.sparkSession
    month = F.trunc("recorded_at", "month")
    first, last = _recorded(wh.raw).agg(F.min(month), F.max(month)).first()
    if first is None:
        return invoices(wh, [until or dt.date(1970, 1, 1)])
    months = month_starts(first, min(last, until or last))

    @cache
    def from_first_open() -> DataFrame:
        return table_materialize(invoices(wh, months[len(closed):]), run_folder(spark, "open-months"))

    closed = []
    for month in months:
        closed.append(stored_table(spark, f"{folder}/{month:%Y-%m}",
                                   lambda: from_first_open().where(F.col("invoice_month") == F.lit(month))))
    return reduce(DataFrame.unionByName, closed)
