"""Making sense of uploaded CSV files, each of which has its own header.

Names match whatever their case, quoting, padding and order. A line is good if its quotes are
paired and it has as many fields as its header. Blank lines and repeats of the header are not
data, and a file that names a column twice has no good lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.columns import LABEL, MEASURES, RAW_COLUMNS
from txnrisk.functions.delimited import (
    split_fields_if_complete,
    parse_header_names,
    strip_bom,
)
from txnrisk.functions.numbers import parse_finite_decimals, as_integer, literal
from txnrisk.operators.cleaning import split_mixed_types
from txnrisk.sources.text_files import TextFiles

# The columns of staged rows. All of them are doubles.
STAGED_COLUMNS = ("time_seconds", *MEASURES, LABEL)
TYPED_SCHEMA = ", ".join(
    [
        "file_path string",
        *(f"{name} double" for name in STAGED_COLUMNS),
        "line string, reason string",
    ]
)

CLASHING_HEADER = "clashing_header"
MALFORMED = "malformed"
HIDDEN_NAME = "hidden_name"


def _string_array_sql(names: Sequence[str]) -> str:
    return f"cast(array({', '.join(literal(name) for name in names)}) AS array<string>)"


def parse_file_layouts(uploads: TextFiles) -> DataFrame:
    """The files' heads with their column ``names`` and the names that are ``clashing``."""
    repeated = "filter(names, (name, index) -> array_position(names, name) <= index)"
    return uploads.heads.withColumn(
        "names", F.expr(parse_header_names("first_line"))
    ).withColumn("clashing", F.expr(f"array_sort(array_distinct({repeated}))"))


def audit_headers(
    uploads: TextFiles, expected: Sequence[str] = RAW_COLUMNS
) -> DataFrame:
    """Each file's normalised names, those that are missing, extra or clashing, and a ``status``."""
    wanted = _string_array_sql(expected)
    status = """CASE WHEN size(clashing) > 0 THEN 'rejected'
                     WHEN size(missing) > 0 THEN 'incomplete'
                     ELSE 'ok' END"""
    return (
        parse_file_layouts(uploads)
        .dropDuplicates(["file_path"])
        .selectExpr(
            "file_path",
            "names",
            f"array_sort(array_except({wanted}, names)) AS missing",
            f"array_sort(array_except(names, {wanted})) AS extra",
            "clashing",
        )
        .withColumn("status", F.expr(status))
    )


def count_layouts(
    uploads: TextFiles, expected: Sequence[str] = RAW_COLUMNS
) -> DataFrame:
    """Each list of ``names`` in the headers: its ``files``, an ``example`` and its ``status``."""
    layouts = audit_headers(uploads, expected).groupBy("names", "status")
    counted = layouts.agg(
        F.count("*").alias("files"), F.min("file_path").alias("example")
    )
    return counted.select("names", "files", "example", "status")


def split_lines(
    uploads: TextFiles, layouts: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Every line that is neither blank nor a header, with its ``fields`` or a ``reason`` why not.

    ``texts`` holds the fields of the given columns in that order, with null for a column that the
    file lacks. Names are looked up once per file, not once per line.
    """
    positions = f"transform({_string_array_sql(columns)}, name -> int(array_position(names, name)) - 1)"
    per_part = layouts.selectExpr(
        "part",
        "file_path",
        "first_line",
        "names",
        "size(clashing) > 0 AS clashes",
        "if(size(clashing) > 0, -1, size(names)) AS width",
        f"{positions} AS positions",
        f"names = {_string_array_sql(columns)} AS in_order",
    )
    reason = f"""CASE WHEN clashes THEN '{CLASHING_HEADER}'
                      WHEN fields IS NULL THEN '{MALFORMED}' END"""
    return (
        uploads.lines_with(per_part)
        .filter(f"trim(line) != '' AND {strip_bom('line')} != first_line")
        .selectExpr("*", f"{split_fields_if_complete('line', 'width')} AS fields")
        .selectExpr(
            "file_path",
            "line",
            "names",
            "fields",
            "array_contains(positions, -1) AS lacks_column",
            "if(in_order, fields, transform(positions, at -> get(fields, at))) AS texts",
            f"{reason} AS reason",
        )
    )


def parse_typed_lines(uploads: TextFiles) -> DataFrame:
    """The data lines under the declared schema. A bad line has its ``line`` and ``reason`` instead.

    A field that is no finite decimal number is null, and so is a column that the file lacks.
    """
    lines = split_lines(uploads, parse_file_layouts(uploads), RAW_COLUMNS)
    return lines.withColumn(
        "numbers", F.expr(parse_finite_decimals("texts"))
    ).selectExpr(
        "file_path",
        *(f"numbers[{index}] AS {name}" for index, name in enumerate(STAGED_COLUMNS)),
        "if(reason IS NULL, NULL, line) AS line",
        "reason",
    )


def good_rows(typed: DataFrame) -> DataFrame:
    """The good lines among :func:`typed_lines`."""
    return typed.filter("reason IS NULL").select("file_path", *STAGED_COLUMNS)


def filter_quarantined_lines(typed: DataFrame) -> DataFrame:
    """The bad lines among :func:`typed_lines`."""
    return typed.filter("reason IS NOT NULL").select("file_path", "line", "reason")


def find_invalid_lines(uploads: TextFiles) -> DataFrame:
    """Every data line that a model could not learn from, with the first reason that applies."""
    numbers = parse_finite_decimals("texts")
    not_numbers = (
        f"slice(transform({numbers}, number -> number IS NULL), 2, {len(MEASURES)})"
    )
    bad_column = f"get({_string_array_sql(MEASURES)}, int(array_position({not_numbers}, true)) - 1)"
    reason = f"""
        CASE WHEN reason = '{CLASHING_HEADER}' THEN reason
             WHEN lacks_column THEN 'missing_column'
             WHEN reason IS NOT NULL THEN reason
             WHEN {as_integer("texts[0]")} IS NULL THEN 'bad_time'
             WHEN bad_column IS NOT NULL THEN 'bad_number'
             WHEN trim(element_at(texts, -1)) NOT IN ('0', '1') THEN 'bad_class'
        END"""
    # Coming from a generator, the column is worked out once instead of again inside the filter.
    return (
        split_lines(uploads, parse_file_layouts(uploads), RAW_COLUMNS)
        .selectExpr("*", f"explode(array({bad_column})) AS bad_column")
        .withColumn("reason", F.expr(reason))
        .filter("reason IS NOT NULL")
        .withColumn("bad_column", F.expr("if(reason = 'bad_number', bad_column, NULL)"))
        .select("file_path", "line", "reason", "bad_column")
    )


def parse_mixed_column(uploads: TextFiles, column: str) -> DataFrame:
    """One column of the good lines, with integers in ``long`` and all other text in ``string``."""
    layouts = parse_file_layouts(uploads).filter(F.array_contains("names", column))
    lines = split_lines(uploads, layouts, [column]).filter("reason IS NULL")
    return split_mixed_types(
        lines.select("file_path", F.col("texts")[0].alias(column)), [column]
    )
