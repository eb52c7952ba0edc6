"""Cleaning and type coercion for transaction tables whose schema was inferred from dirty files."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from txnrisk.columns import IDENTIFIERS, KEY, LABEL, MEASURES
from txnrisk.functions import clock
from txnrisk.functions.numbers import (
    as_decimal,
    as_double,
    as_integer,
    parse_mixed_type,
    finite_or_null,
    is_null_or_non_finite,
    literal,
    quoted,
)


def normalize_names(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names, so that a check for ``class`` also matches ``Class``."""
    names = [name.strip().lower() for name in df.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(
            f"Columns differ only in case or spacing: {', '.join(duplicates)}"
        )
    return df if names == df.columns else df.toDF(*names)


def is_mixed_type(data_type: DataType) -> bool:
    """Return whether the type is a struct with ``long`` (integers) and ``string`` (other text)."""
    field_names = data_type.names if isinstance(data_type, StructType) else []
    return {"long", "string"} <= {name.lower() for name in field_names}


def split_mixed_types(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Parse string columns into structs with integers in ``long`` and other text in ``string``."""
    return df.withColumns(
        {name: F.expr(parse_mixed_type(quoted(name))) for name in columns}
    )


def coerce_numeric_sql(
    name: str, data_type: DataType, within: str | None = None
) -> str:
    """Build SQL that coerces a column, or a field of the struct ``within``, to a number.

    Unparseable strings become null. Times and labels are integers, so only the ``long`` field is
    read when those columns have the mixed type.
    """
    column = f"{quoted(within)}.{quoted(name)}" if within else quoted(name)
    if is_mixed_type(data_type):
        if name in ("time", LABEL):
            return f"{column}.long"
        return f"coalesce(double({column}.long), {as_double(f'{column}.string')})"
    if isinstance(data_type, StringType):
        return as_integer(column) if name == "time" else as_double(column)
    return column


def coerce_numeric(
    df: DataFrame, exclude: Collection[str] = (*IDENTIFIERS, "time")
) -> DataFrame:
    """Coerce the schema's string and mixed-type columns to numbers, except those in ``exclude``."""
    return df.withColumns(
        {
            field.name: F.expr(coerce_numeric_sql(field.name, field.dataType))
            for field in df.schema
            if field.name not in exclude
            and (
                isinstance(field.dataType, StringType) or is_mixed_type(field.dataType)
            )
        }
    )


def coerce_before_filter(df: DataFrame) -> DataFrame:
    """Apply :func:`coerce_numeric` to a DataFrame that will be filtered on the coerced columns.

    Predicate pushdown inlines a column's expression into a downstream filter, which would parse
    every string twice. Wrapping the expressions in a generator evaluates them only once.
    """
    coerced_df = coerce_numeric(df)
    columns = [quoted(name) for name in df.columns]
    coerced_cols = [
        name
        for name, old, new in zip(columns, df.dtypes, coerced_df.dtypes)
        if old != new
    ]
    if not coerced_cols:
        return coerced_df
    other_cols = [name for name in columns if name not in coerced_cols]
    return coerced_df.select(
        *other_cols, F.inline(F.array(F.struct(*coerced_cols)))
    ).select(*columns)


def time_seconds(df: DataFrame, recover: bool = False) -> Column:
    """Return ``time`` as a numeric column, whether it is stored as a struct, string or number.

    Strings such as ``1.47e+05`` become null unless ``recover`` is set, which returns a double.
    """
    data_type = df.schema["time"].dataType
    seconds_sql = coerce_numeric_sql("time", data_type)
    if not recover:
        return F.expr(seconds_sql)
    text_sql = "time.string" if is_mixed_type(data_type) else "string(time)"
    return F.expr(
        f"coalesce(double({seconds_sql}), {finite_or_null(as_decimal(text_sql))})"
    )


def flatten_time(df: DataFrame, recover: bool = False) -> DataFrame:
    """Drop ``time`` and append a numeric ``time_seconds`` column derived from it."""
    return df.withColumn("time_seconds", time_seconds(df, recover)).drop("time")


def repair_schema(df: DataFrame) -> DataFrame:
    """Normalize names, coerce strings to numbers and replace ``time`` with ``time_seconds``."""
    return flatten_time(coerce_numeric(normalize_names(df)))


def filter_label(df: DataFrame, value: int, label_col: str = LABEL) -> DataFrame:
    """Return the rows whose label equals ``value``. Null labels never match."""
    return df.filter(F.col(label_col) == value)


def recover_times(txns: DataFrame) -> DataFrame:
    """Return each transaction's time, its source and a corrected weekend flag.

    Times stored as strings are recovered where possible.
    """
    time_source = (
        F.when(F.col("stored").isNotNull(), "long")
        .when(F.col("time_seconds").isNotNull(), "text")
        .otherwise("none")
    )
    times_df = txns.select(
        KEY,
        time_seconds(txns).alias("stored"),
        time_seconds(txns, recover=True).alias("time_seconds"),
    )
    return times_df.select(
        KEY,
        "time_seconds",
        time_source.alias("time_source"),
        clock.is_weekend(F.col("time_seconds")).alias("is_weekend"),
    )


def faulty_columns(df: DataFrame, within: str | None = None) -> Column:
    """Return the names of the columns that make a raw row invalid as model input, in table order.

    ``within`` names a struct column holding a row of ``df`` to validate instead of the row itself.
    """
    numeric_exprs = {
        field.name: coerce_numeric_sql(field.name, field.dataType, within)
        for field in df.schema
    }
    invalid_exprs = {
        name: is_null_or_non_finite(numeric_exprs[name]) for name in ("time", *MEASURES)
    }
    if LABEL in numeric_exprs:
        invalid_exprs[LABEL] = f"({numeric_exprs[LABEL]} IN (0, 1)) IS NOT TRUE"
    names_sql = ", ".join(
        f"if({predicate}, {literal(name)}, NULL)"
        for name, predicate in invalid_exprs.items()
    )
    return F.expr(f"array_compact(array({names_sql}))")
