"""Declared schemas of the raw tables and the derived tables.

Raw tables are always read with these schemas; nothing is inferred.
"""

from pyspark.sql.types import (
    BooleanType, DateType, DecimalType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType,
)

RATE = DecimalType(9, 2)      # price per minute
COST = DecimalType(18, 2)     # priced connection
MONEY_SUM = DecimalType(28, 2)  # sums of costs
TENURE = DecimalType(5, 2)


def _fields(*spec):
    return StructType([StructField(name, dtype, True) for name, dtype in spec])


CALLS = _fields(
    ("connection_id", StringType()),
    ("phone_number", StringType()),
    ("call_time", TimestampNTZType()),
    ("duration", IntegerType()),
    ("is_international", StringType()),
    ("is_roaming", StringType()),
    ("recorded_at", TimestampNTZType()),
)

# voicemails and customer_service share one layout
TYPED_CONNECTIONS = _fields(
    ("connection_id", StringType()),
    ("phone_number", StringType()),
    ("call_time", TimestampNTZType()),
    ("duration", IntegerType()),
    ("call_type_id", IntegerType()),
    ("recorded_at", TimestampNTZType()),
)

CUSTOMERS = _fields(
    ("phone_number", StringType()),
    ("dob", DateType()),
    ("plan_id", IntegerType()),
    ("nrs", StringType()),
    ("contract_start_date", DateType()),
    ("contract_end_date", StringType()),
)

CALL_RATES = _fields(
    ("call_type_id", IntegerType()),
    ("plan_id", IntegerType()),
    ("cost_per_minute", RATE),
)

# generic lookup layout as exported: id, name
GENERIC_LOOKUP = _fields(("id", IntegerType()), ("name", StringType()))

PHONE_CODES = _fields(
    ("prefix", IntegerType()),
    ("location", StringType()),
    ("county", StringType()),
)

NRS_DESCRIPTOR = _fields(
    ("nrs", StringType()),
    ("nrs_label", StringType()),
    ("nrs_description", StringType()),
)

RAW = {
    "calls": CALLS,
    "voicemails": TYPED_CONNECTIONS,
    "customer_service": TYPED_CONNECTIONS,
    "customers": CUSTOMERS,
    "call_rates": CALL_RATES,
    "contract_plans": GENERIC_LOOKUP,
    "rate_types": GENERIC_LOOKUP,
    "phone_codes": PHONE_CODES,
    "nrs_descriptor": NRS_DESCRIPTOR,
}

FACT = _fields(
    ("connection_id", StringType()),
    ("phone_number", StringType()),
    ("call_time", TimestampNTZType()),
    ("duration", IntegerType()),
    ("call_type", IntegerType()),
    ("plan_id", IntegerType()),
    ("cost_per_minute", RATE),
    ("total_cost", COST),
)

MERGED_RECORD = ["connection_id", "phone_number", "call_time", "duration", "call_type"]

CASE_COLUMNS = [
    "case_id", "phone_number", "month_num", "cost_per_month", "total_calls",
    "plan_id", "nrs", "age", "county", "years_under_contract", "made_custserv",
    "made_roaming", "made_international", "churned",
]

__all__ = [
    "BooleanType", "LongType", "CALLS", "TYPED_CONNECTIONS", "CUSTOMERS",
    "CALL_RATES", "GENERIC_LOOKUP", "PHONE_CODES", "NRS_DESCRIPTOR", "RAW",
    "FACT", "MERGED_RECORD", "CASE_COLUMNS", "RATE", "COST", "MONEY_SUM",
    "TENURE",
]
