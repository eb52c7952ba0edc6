"""SQL expressions for splitting a line of delimited text into fields.

Spark's CSV reader maps fields by position, applies one header to all files and guesses at
unbalanced quotes. Uploads differ in column order and contain malformed lines that must be reported
unchanged, so the jobs read raw lines and split them with these expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from txnrisk.functions.numbers import literal

BYTE_ORDER_MARK = "\ufeff"


@dataclass(frozen=True)
class Dialect:
    """Format options for delimited files. Quotes inside a quoted field are escaped by doubling."""

    delimiter: str = ","
    quote: str = '"'
    has_header: bool = True


def _escape_regex(text: str) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)


def split_fields(line: str, dialect: Dialect = Dialect()) -> str:
    """Return SQL that splits a line into unquoted fields; null if its quotes are unbalanced."""
    quote = _escape_regex(dialect.quote)
    delimiter = _escape_regex(dialect.delimiter)
    delim_start = _escape_regex(dialect.delimiter[0])
    # Possessive quantifiers keep matching linear and avoid a stack overflow on long fields.
    field = f"(?:[^{quote}{delim_start}]++|{quote}[^{quote}]*+{quote}|(?!{delimiter}){delim_start})*+"
    quote_lit = literal(dialect.quote)
    escaped_quote_lit = literal(dialect.quote * 2)
    unquoted = f"""
        if(startswith(trim(field), {quote_lit}) AND endswith(trim(field), {quote_lit}),
           replace(substr(trim(field), 2, length(trim(field)) - 2), {escaped_quote_lit}, {quote_lit}),
           field)"""
    # Java splits on a plain single character without compiling a regex.
    separator = (
        literal(dialect.delimiter)
        if dialect.delimiter in (",", ";")
        else f"r'{delimiter}'"
    )
    terminated = f"concat({line}, {literal(dialect.delimiter)})"
    # Fast path: most quotes enclose a whole field with no special characters and can be stripped.
    simple_quoted = (
        rf"(?<=^|{delimiter}){quote}[^{quote}{delim_start}]*+{quote}(?={delimiter}|\z)"
    )
    return f"""
        CASE
          WHEN NOT contains({line}, {quote_lit}) THEN split({line}, {separator}, -1)
          WHEN {line} RLIKE r'^(?:[^{quote}]++|{simple_quoted})*+\\z' THEN
            split(replace({line}, {quote_lit}, ''), {separator}, -1)
          WHEN regexp_count({line}, r'{quote}') % 2 = 0 THEN
            transform(regexp_extract_all({terminated}, r'({field}){delimiter}', 1),
                      field -> if(contains(field, {quote_lit}), {unquoted}, field))
        END"""


def split_fields_if_complete(
    line: str, num_fields: str, dialect: Dialect = Dialect()
) -> str:
    """Return a SQL generator of one value per line: its fields if it has ``num_fields``, else null.

    A generator stops the optimizer from inlining the split into every downstream filter.
    """
    fields = split_fields(line, dialect)
    return (
        f"explode_outer(filter(array({fields}), found -> size(found) = {num_fields}))"
    )


def strip_bom(line: str) -> str:
    """Return SQL that strips a leading byte-order mark from a line."""
    bom = literal(BYTE_ORDER_MARK)
    return f"if(startswith({line}, {bom}), substr({line}, 2), {line})"


def parse_header_names(header: str) -> str:
    """Return SQL that parses a comma-separated header into unquoted, trimmed, lowercase names."""
    names = f"""coalesce({split_fields(header)}, split(replace({header}, '"', ''), ',', -1))"""
    return f"transform({names}, name -> lower(trim(name)))"
