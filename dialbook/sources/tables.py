"""Read raw tables with declared schemas.

Every raw table is read with the schema declared in :mod:`dialbook.schemas`.
Before the scan is planned, the schema stored in the Parquet footers is
compared with the declared one and any column whose type differs raises
:class:`SchemaMismatch`, so a silently re-typed export never reaches the
warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from dialbook import schemas


class SchemaMismatch(ValueError):
    """A stored column does not have the declared type."""


def _check_against(stored: StructType, declared: StructType, where: str) -> None:
    stored_types = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored_types:
            problems.append(f"{field.name}: missing")
        elif stored_types[field.name] != field.dataType:
            problems.append(
                f"{field.name}: stored {stored_types[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# Paths whose stored schema already passed the check for a declared schema.
_CHECKED: set[tuple[str, str]] = set()


def load_raw(spark: SparkSession, tables_dir: str, name: str,
             schema: StructType | None = None) -> DataFrame:
    """Load one raw Parquet table with its declared schema.

    Only the footers are read to check the types, once per path and declared
    schema in a process; the scan itself stays lazy so column pruning and
    filter pushdown still reach the files.
    """
    declared = schema if schema is not None else schemas.RAW[name]
    path = table_path(tables_dir, name)
    key = (path, declared.json())
    if key not in _CHECKED:
        _check_against(spark.read.parquet(path).schema, declared, path)
        _CHECKED.add(key)
    return spark.read.schema(declared).parquet(path)


def load_tables(spark: SparkSession, tables_dir: str, names=None) -> dict[str, DataFrame]:
    names = list(names) if names is not None else list(schemas.RAW)
    return {name: load_raw(spark, tables_dir, name) for name in names}


def csv_load(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Load a headed, quoted CSV export as a typed table.

    Headers may have dots where the schema has underscores.  Text stands in double quotes,
    with inner quotes doubled, and may hold line breaks; an empty field without quotes is
    NULL and one with quotes is empty text.  Dates are written 2021-01-31 and times
    2021-01-31T12:00:00, with up to six decimals.  Other headers, malformed rows and values
    that do not fit the declared type, decimals with too many places included, fail the read.

    As text may hold line breaks, one task reads a whole file: deliver large tables in many.
    """
    def reader():
        return (spark.read.option("header", True).option("quote", '"').option("escape", '"')
                .option("multiLine", True).option("mode", "FAILFAST").option("enforceSchema", False))

    headers = reader().csv(path).columns
    if [h.replace(".", "_") for h in headers] != schema.fieldNames():
        raise SchemaMismatch(f"{path}: headers {headers}, declared {schema.fieldNames()}")
    # decimals are read with spare places, which Spark would round away without a word
    spare = {f.name: DecimalType(38, 18) if isinstance(f.dataType, DecimalType) else f.dataType for f in schema.fields}
    empty = uuid.uuid4().hex    # stands for quoted empty text, which Spark would read as NULL
    table = (reader().schema(StructType([StructField(h, spare[f.name]) for h, f in zip(headers, schema.fields)]))
             .option("emptyValue", empty).option("dateFormat", "yyyy-MM-dd")
             .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSSSS][.SSSS][.SSS][.SS][.S]")
             .csv(path).toDF(*schema.fieldNames()))

    def typed(field: StructField):
        value = F.col(field.name)
        if isinstance(field.dataType, StringType):
            return F.when(value == empty, "").otherwise(value).alias(field.name)
        if isinstance(field.dataType, DecimalType):
            short = value.cast(field.dataType)
            misfit = F.raise_error(F.concat(F.lit(f"{path}: {field.name} has too many places: "), value.cast("string")))
            return F.when(value.isNull() | (short == value), short).otherwise(misfit).alias(field.name)
        return value

    return table.select(*map(typed, schema.fields))


def header_normalize(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Dots in headers become underscores, then table-specific renames apply."""
    names = [c.replace(".", "_") for c in df.columns]
    renames = renames or {}
    return df.toDF(*[renames.get(n, n) for n in names])


# Generic lookup headers get table-specific names.
LOOKUP_RENAMES = {
    "contract_plans": {"id": "contract_id", "name": "contract_name"},
    "rate_types": {"id": "rate_type_id", "name": "rate_name"},
}


def rename_lookup_headers(name: str, df: DataFrame) -> DataFrame:
    return header_normalize(df, LOOKUP_RENAMES.get(name, {}))
