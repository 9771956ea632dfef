"""Warehouse build: raw exports to a priced call fact table and customer dimension.

The plan, end to end::

    calls --parse flags--> classify --+
    voicemails ----------------------+--> union (copies kept), salt per row
    customer_service ----------------+                |
                                                      v
    customers --newest contract per phone--> salted join on (phone_number, salt)
                                                      |
                                       distinct inside the join's partitions
                                                      |
    call_rates (broadcast while small)  ---------> join on (plan, type)
                                                      |
                                                      v
                                           total_cost in exact cents

Shuffles: the connection records cross the network once, hash partitioned
on (phone_number, salt) for the contract join.  A row's salt is a hash of its
own record columns, so copies of a record land in the same task and the
distinct needs no shuffle of its own.  Hot calling numbers are spread over
the salts.  The contracts take one shuffle for their dedup (a partial max, so
repeated contracts cannot skew it) and one to meet the records.  The lookups
are fixed-size, and Spark broadcasts them below its own size threshold.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from dialbook import schemas
from dialbook.functions.calendar import (
    day_name, month_name, time_of_day, whole_years, years_two_places,
)
from dialbook.functions.money import price_call
from dialbook.operators.joins import hot_keys, salted_join
from dialbook.operators.prefix import longest_prefix_match
from dialbook.operators.quality import check_foreign_key, check_primary_key, reconcile_counts
from dialbook.sources.tables import load_raw, rename_lookup_headers

AS_OF = dt.date(2021, 12, 1)   # reference date for ages and open contracts
OFF_PEAK_FROM = 17             # off-peak starts at 17:00 ...
OFF_PEAK_UNTIL = 9             # ... and ends at 09:00
CALL_TYPES = {"peak": 1, "off_peak": 2, "international": 3, "roaming": 4,
              "voicemail": 5, "customer_care": 6}


class RawTables:
    """The raw tables of one folder, each loaded (and type-checked) on first use.

    Frames can also be given directly, as tests and streams do.
    """

    NAMES = tuple(schemas.RAW)

    def __init__(self, spark: SparkSession | None = None, tables_dir: str | None = None, **frames):
        self._spark, self._dir, self._frames = spark, tables_dir, dict(frames)

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "RawTables":
        return cls(spark, tables_dir)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RawTables.NAMES:
            raise AttributeError(name)
        if name not in self._frames:
            if self._dir is None:
                raise AttributeError(f"table {name} was not given")
            self._frames[name] = load_raw(self._spark, self._dir, name)
        return self._frames[name]

    @property
    def plans(self) -> DataFrame:
        """contract_plans with table-specific headers."""
        return rename_lookup_headers("contract_plans", self.contract_plans)

    @property
    def types(self) -> DataFrame:
        """rate_types with table-specific headers."""
        return rename_lookup_headers("rate_types", self.rate_types)


# ---------------------------------------------------------------- loading

def _flag(text_col: str):
    c = F.col(text_col)
    return F.when(c == F.lit("TRUE"), F.lit(True)).when(c == F.lit("FALSE"), F.lit(False))


def calls_load(calls: DataFrame) -> DataFrame:
    """Raw calls with the text flags parsed into nullable booleans.

    Only the exact texts 'TRUE' and 'FALSE' are values; anything else
    (other case, white space, NULL) becomes NULL and clears flags_valid.
    """
    valid = (F.col("is_international").isin("TRUE", "FALSE")
             & F.col("is_roaming").isin("TRUE", "FALSE"))
    return calls.select(
        "connection_id", "phone_number", "call_time", "duration",
        _flag("is_international").alias("is_international"),
        _flag("is_roaming").alias("is_roaming"),
        "recorded_at",
        F.coalesce(valid, F.lit(False)).alias("flags_valid"),
    )


def call_classify(calls: DataFrame) -> DataFrame:
    """Call type from the flags and the starting hour.

    Roaming wins over international; a call is off-peak only when both flags
    are exactly false and it starts at or after 17:00 or before 09:00.
    Anything undecided (NULL flags, NULL time) is peak.  No weekend rule.
    """
    parsed = calls_load(calls)
    hour = F.hour("call_time")
    off_peak = ((F.col("is_international") == F.lit(False)) & (F.col("is_roaming") == F.lit(False))
                & ((hour >= OFF_PEAK_FROM) | (hour < OFF_PEAK_UNTIL)))
    call_type = (F.when(F.col("is_roaming") == F.lit(True), F.lit(CALL_TYPES["roaming"]))
                 .when(F.col("is_international") == F.lit(True), F.lit(CALL_TYPES["international"]))
                 .when(F.coalesce(off_peak, F.lit(False)), F.lit(CALL_TYPES["off_peak"]))
                 .otherwise(F.lit(CALL_TYPES["peak"])))
    return parsed.select("connection_id", "phone_number", "call_time", "duration",
                         "recorded_at", call_type.cast("int").alias("call_type"))


def connection_records(classified: DataFrame, voicemails: DataFrame,
                       customer_service: DataFrame) -> DataFrame:
    """The five-column connection records of the three sources, copies kept."""
    cols = schemas.MERGED_RECORD
    parts = [
        classified.select(*cols),
        voicemails.select(*cols[:-1], F.col("call_type_id").alias("call_type")),
        customer_service.select(*cols[:-1], F.col("call_type_id").alias("call_type")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def calls_merge(classified: DataFrame, voicemails: DataFrame, customer_service: DataFrame) -> DataFrame:
    """Distinct five-column connection records of the three sources.

    recorded_at is not carried, so re-deliveries collapse while a re-issue
    with a corrected duration stays a second record.
    """
    return connection_records(classified, voicemails, customer_service).distinct()


# ---------------------------------------------------------------- customers

CONTRACT_ORDER = ["contract_start_date", "dob", "plan_id", "nrs", "contract_end_date"]


def newest_contract(df: DataFrame, key: str = "phone_number") -> DataFrame:
    """One row per ``key``: the newest contract by :data:`CONTRACT_ORDER`.

    A struct max compares field by field with NULL smallest, and runs as a
    partial aggregation, so many contracts for one number never meet in a
    single task.
    """
    best = df.groupBy(key).agg(F.max(F.struct(*CONTRACT_ORDER)).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in CONTRACT_ORDER])


def customers_dedup(customers: DataFrame) -> DataFrame:
    """Exactly one current contract per phone number (exact text)."""
    return newest_contract(customers).select(*schemas.CUSTOMERS.fieldNames())


def end_date(col: str = "contract_end_date"):
    """contract_end_date text read as a YYYY-MM-DD date (NULL if not a date)."""
    return F.try_to_date(F.col(col), "yyyy-MM-dd")


def customer_enrich(current: DataFrame, phone_codes: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Add age, years_under_contract, location and county.

    age is whole years from dob to ``as_of``; years_under_contract runs from
    the start to the end date (or ``as_of`` while open), to 2 places and may
    be negative; location and county come from the longest area prefix.
    """
    as_of_col = F.lit(as_of)
    enriched = current.select(
        *schemas.CUSTOMERS.fieldNames(),
        whole_years(as_of_col, F.col("dob")).alias("age"),
        years_two_places(F.coalesce(end_date(), as_of_col), F.col("contract_start_date"))
        .alias("years_under_contract"),
    )
    return longest_prefix_match(enriched, phone_codes)


def rate_card(call_rates: DataFrame, contract_plans: DataFrame, rate_types: DataFrame) -> DataFrame:
    """The tariff with plan and call type names."""
    plans = rename_lookup_headers("contract_plans", contract_plans)
    types = rename_lookup_headers("rate_types", rate_types)
    out = (call_rates
           .join(plans, F.col("plan_id") == F.col("contract_id"), "left")
           .join(types, F.col("call_type_id") == F.col("rate_type_id"), "left"))
    return out.select("plan_id", "contract_name", "call_type_id", "rate_name", "cost_per_minute")


# ---------------------------------------------------------------- fact table

def calling_hot_keys(raw: RawTables, share: float | None = None) -> DataFrame:
    """Calling numbers with more raw connections than one task should get (see :func:`hot_keys`)."""
    phones = (raw.calls.select("phone_number")
              .unionByName(raw.voicemails.select("phone_number"))
              .unionByName(raw.customer_service.select("phone_number")))
    return hot_keys(phones, "phone_number", share)


def contracted_connections(records: DataFrame, current: DataFrame, hot: DataFrame,
                           dedup: bool = True) -> DataFrame:
    """Distinct connection records with the caller's current contract attached.

    Adds contract_found, plan_id and contract_end_date (NULL when the number
    is no customer's).  With ``dedup`` the copies in ``records`` are removed
    inside the contract join's partitions, so the records are shuffled once;
    the result equals joining :func:`calls_merge` to the contracts.
    """
    contracts = current.select("phone_number", "plan_id", "contract_end_date",
                               F.lit(True).alias("contract_found"))
    joined = salted_join(records, contracts, "phone_number", hot,
                         salt_by=["connection_id", "call_time", "duration"], how="left",
                         distinct=dedup)
    return joined.withColumn("contract_found", F.coalesce(F.col("contract_found"), F.lit(False)))


def price(contracted: DataFrame, call_rates: DataFrame) -> DataFrame:
    """Attach the tariff for (plan_id, call_type) and price every record."""
    rates = call_rates.select(F.col("plan_id").alias("_rate_plan"),
                              F.col("call_type_id").alias("_rate_type"), "cost_per_minute")
    joined = contracted.join(
        rates,
        (F.col("plan_id") == F.col("_rate_plan")) & (F.col("call_type") == F.col("_rate_type")),
        "left")
    return (joined.withColumn("tariff_found", F.col("_rate_plan").isNotNull())
            .withColumn("total_cost", price_call("duration", "cost_per_minute"))
            .drop("_rate_plan", "_rate_type"))


@dataclass
class Warehouse:
    """The lazily built warehouse of one set of raw tables."""

    raw: RawTables
    merged: DataFrame
    current: DataFrame          # newest contract per phone, as stored
    priced: DataFrame           # fact columns plus contract and tariff markers
    as_of: dt.date = AS_OF

    @property
    def fact(self) -> DataFrame:
        return self.priced.select(*schemas.FACT.fieldNames())

    @property
    def customers(self) -> DataFrame:
        """The enriched customer dimension."""
        return customer_enrich(self.current, self.raw.phone_codes, self.as_of)


def build(raw: RawTables, as_of: dt.date = AS_OF, hot_share: float | None = None) -> Warehouse:
    classified = call_classify(raw.calls)
    records = connection_records(classified, raw.voicemails, raw.customer_service)
    merged = records.distinct()
    current = customers_dedup(raw.customers)
    contracted = contracted_connections(records, current, calling_hot_keys(raw, hot_share))
    priced = price(contracted, raw.call_rates)
    return Warehouse(raw=raw, merged=merged, current=current, priced=priced, as_of=as_of)


def date_dim(fact: DataFrame) -> DataFrame:
    """Calendar dimension: one row per distinct non-NULL call time."""
    t = F.col("date_long")
    times = fact.select(F.col("call_time").alias("date_long")).where(t.isNotNull()).distinct()
    return times.select(
        "date_long",
        F.quarter(t).alias("quarter"),
        F.month(t).alias("month_num"),
        month_name(t).alias("month_name"),
        day_name(t).alias("day_name"),
        time_of_day(t).alias("time_of_day"),
    )


# ---------------------------------------------------------------- checks

def merge_reconciliation(raw: RawTables, merged: DataFrame) -> DataFrame:
    return reconcile_counts({
        "calls": raw.calls, "voicemails": raw.voicemails,
        "customer_service": raw.customer_service, "all_calls": merged,
    })


def primary_key_violations(raw: RawTables) -> DataFrame:
    """Duplicate or NULL keys of the seven keyed tables, as loaded."""
    checks = [
        check_primary_key(raw.calls, ["connection_id"], "calls"),
        check_primary_key(raw.voicemails, ["connection_id"], "voicemails"),
        check_primary_key(raw.customer_service, ["connection_id"], "customer_service"),
        check_primary_key(raw.customers, ["phone_number"], "customers"),
        check_primary_key(raw.contract_plans, ["id"], "contract_plans"),
        check_primary_key(raw.rate_types, ["id"], "rate_types"),
        check_primary_key(raw.call_rates, ["plan_id", "call_type_id"], "call_rates"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


# Fact columns that reference a parent table.
FACT_REFERENCES = ["call_time", "phone_number", "plan_id", "call_type"]


def foreign_key_orphans(fact: DataFrame, current: DataFrame, raw: RawTables) -> DataFrame:
    """Fact and customer references without a parent row.

    ``fact`` needs only :data:`FACT_REFERENCES`.  Five checks read it, so
    pass a written table: each check then scans a few columns instead of
    rebuilding the fact table from the raw exports.
    """
    checks = [
        check_foreign_key(fact, ["call_time"], date_dim(fact), ["date_long"], "fact_date"),
        check_foreign_key(fact, ["phone_number"], current, ["phone_number"], "fact_customer"),
        check_foreign_key(fact, ["plan_id"], raw.contract_plans, ["id"], "fact_plan"),
        check_foreign_key(fact, ["call_type"], raw.rate_types, ["id"], "fact_rate_type"),
        check_foreign_key(fact, ["plan_id", "call_type"], raw.call_rates,
                          ["plan_id", "call_type_id"], "fact_call_rate"),
        check_foreign_key(current, ["nrs"], raw.nrs_descriptor, ["nrs"],
                          "customer_grade"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def unbilled_calls(wh: Warehouse) -> DataFrame:
    """Fact rows without a cost and the first reason that applies."""
    p = wh.priced
    reason = (F.when(~F.col("contract_found"), F.lit("unknown_customer"))
              .when(F.col("plan_id").isNull(), F.lit("no_plan"))
              .when(~F.col("tariff_found"), F.lit("no_tariff"))
              .when(F.col("duration").isNull(), F.lit("no_duration")))
    return p.where(F.col("total_cost").isNull()).select(*schemas.MERGED_RECORD, reason.alias("reason"))


def post_cancellation_calls(wh: Warehouse) -> DataFrame:
    """Billed connections on or after the caller's contract end date."""
    p = wh.priced.withColumn("_end", end_date())
    late = p.where(F.col("_end").isNotNull() & F.col("call_time").isNotNull()
                   & (F.col("call_time") >= F.col("_end").cast("timestamp_ntz")))
    return late.select(
        *schemas.MERGED_RECORD,
        F.col("_end").alias("contract_end_date"),
        F.datediff(F.to_date("call_time"), F.col("_end")).cast("int").alias("days_after"),
        "total_cost",
    )
