"""Schema inference for uploaded CSV files, based on a full scan of their values."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.columns import MIXED_TYPE
from txnrisk.functions.numbers import (
    parse_finite_decimals,
    as_integer,
    parse_mixed_type,
    literal,
    quoted,
)
from txnrisk.operators.uploads import parse_file_layouts, split_lines
from txnrisk.sources.text_files import TextFiles

OTHER_COLUMNS = "_other"

_VALUE_COUNT_COLUMNS = (
    "empty_values",
    "integer_values",
    "decimal_values",
    "other_values",
)

_INFERRED_TYPE_SQL = f"""
    CASE WHEN integer_values + decimal_values + other_values = 0 THEN 'string'
         WHEN decimal_values + other_values = 0 THEN 'bigint'
         WHEN integer_values > decimal_values + other_values THEN '{MIXED_TYPE}'
         WHEN other_values = 0 THEN 'double'
         ELSE 'string'
    END"""


class TooManyColumnsError(ValueError):
    """Raised when the number of distinct columns in the uploads exceeds the configured limit."""


@dataclass(frozen=True)
class ColumnLimit:
    """Maximum column count for an inferred schema. Every headerless upload adds new names."""

    columns: int = 10_000

    rest_in_map: bool = False
    """Keep the least frequent columns in a string map instead of failing when over the limit."""


def get_valid_layouts(uploads: TextFiles) -> DataFrame:
    """Return the layouts of files that have no duplicate column names."""
    return parse_file_layouts(uploads).filter("size(clashing) = 0")


def profile_columns(uploads: TextFiles, layouts_df: DataFrame) -> DataFrame:
    """Return each column's file count, value counts by kind and inferred type.

    A column of mostly integers with some other text gets the mixed type, which preserves both.
    ``position`` is the column's lowest index in any header.
    """
    value_kind_sql = f"""
        CASE WHEN number IS NULL THEN if(trim(text) = '', 0, 3)
             WHEN contains(text, '.') OR {as_integer("text")} IS NULL THEN 2
             ELSE 1
        END"""
    value_counts_df = (
        split_lines(uploads, layouts_df)
        .filter("reason IS NULL")
        .selectExpr("names", "fields", f"{parse_finite_decimals('fields')} AS numbers")
        .selectExpr("names", "fields", "posexplode(numbers) AS (position, number)")
        .selectExpr(
            "names[position] AS column_name", "fields[position] AS text", "number"
        )
        .groupBy("column_name", F.expr(f"{value_kind_sql} AS kind"))
        .count()
        .groupBy("column_name")
        .agg(
            *(
                F.expr(f"sum(if(kind = {n}, count, 0)) AS {name}")
                for n, name in enumerate(_VALUE_COUNT_COLUMNS)
            )
        )
    )
    columns_df = (
        layouts_df.dropDuplicates(["file_path"])
        .selectExpr("posexplode(names) AS (position, column_name)")
        .groupBy("column_name")
        .agg(F.count("*").alias("files"), F.min("position").alias("position"))
    )
    return (
        columns_df.join(value_counts_df, "column_name", "left")
        .fillna(0)
        .select(
            "column_name",
            "files",
            *_VALUE_COUNT_COLUMNS,
            F.expr(_INFERRED_TYPE_SQL).alias("found_type"),
            "position",
        )
    )


def resolve_column_types(
    profile_df: DataFrame, limit: ColumnLimit = ColumnLimit()
) -> tuple[dict[str, str], bool]:
    """Return the column types in header order, and whether any columns overflow into a map."""
    most_frequent_df = profile_df.orderBy(
        F.desc("files"), "position", "column_name"
    ).limit(limit.columns + 1)
    columns = most_frequent_df.select("position", "column_name", "found_type").collect()
    typed_cols = columns[: limit.columns]
    overflow_cols = columns[limit.columns :]
    if overflow_cols and not limit.rest_in_map:
        raise TooManyColumnsError(
            f"The uploads name {profile_df.count()} columns, such as {overflow_cols[0].column_name!r}, and "
            f"the limit is {limit.columns}. Look for files without a header, raise the limit, or "
            "keep the rest in a map."
        )
    return {name: data_type for _, name, data_type in sorted(typed_cols)}, bool(
        overflow_cols
    )


def parse_typed_rows(
    uploads: TextFiles,
    layouts_df: DataFrame,
    column_types: Mapping[str, str],
    keep_overflow: bool = False,
) -> DataFrame:
    """Parse valid lines into a DataFrame with the given column types. Empty fields become null.

    If ``keep_overflow`` is set, all remaining columns are kept as strings in the ``_other`` map.
    """
    typed_names_sql = ", ".join(map(literal, column_types))
    overflow_sql = f"map_filter(map_from_arrays(names, fields), (name, text) -> name NOT IN ({typed_names_sql}))"
    parsers = {
        "bigint": lambda index: as_integer(f"texts[{index}]"),
        "double": lambda index: f"numbers[{index}]",
        MIXED_TYPE: lambda index: parse_mixed_type(f"texts[{index}]"),
        "string": lambda index: f"nullif(texts[{index}], '')",
    }
    return (
        split_lines(uploads, layouts_df, list(column_types))
        .filter("reason IS NULL")
        .selectExpr(
            "names", "fields", "texts", f"{parse_finite_decimals('texts')} AS numbers"
        )
        .selectExpr(
            *(
                f"{parsers[data_type](index)} AS {quoted(name or '_unnamed')}"
                for index, (name, data_type) in enumerate(column_types.items())
            ),
            *([f"{overflow_sql} AS {OTHER_COLUMNS}"] if keep_overflow else []),
        )
    )
