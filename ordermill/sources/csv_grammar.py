"""The CSV grammar for record and field boundaries, shared by all raw order readers.

Fields are comma-delimited. LF, CRLF or a lone CR terminates a record, and empty lines are skipped.
A quote at the start of a field opens a quoted value, in which commas and line breaks are literal
and quotes are escaped by doubling. This applies only if the next unescaped quote, at any distance,
is at the end of a field. Any other quote is a literal character.

This matches RFC 4180 for well-formed files. In malformed files, a single stray quote loses no
records. However, a stray quote at the start of a field and a later one at the end of a field are
indistinguishable from a long quoted value, so everything between them is parsed as one field. The
readers warn about this, and the file check reports it.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    nullif,
    regexp_extract_all,
    regexp_substr,
    replace,
    split,
    substring,
    transform,
    try_element_at,
    when,
)

from ordermill.functions.text import matches

# Possessive quantifiers keep matching linear in time and constant in stack depth.
_QUOTED_BODY_PATTERN = '(?:[^"]++|"")*+'
_CLOSED_QUOTE_PATTERN = rf'{_QUOTED_BODY_PATTERN}"(?![^,\r\n])'
_FIELD_PATTERN = f'"{_CLOSED_QUOTE_PATTERN}|[^,]*+'
_RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\r\n])"{_CLOSED_QUOTE_PATTERN}|")++'
_UNCLOSED_QUOTE_PATTERN = (
    f'(?:[^"]++|(?<=[^,])"|"{_CLOSED_QUOTE_PATTERN}|"(?={_QUOTED_BODY_PATTERN}"))*+"'
)


def split_records(text: Column) -> Column:
    """Split a file's full text into records, excluding their line terminators."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def first_record(text: Column) -> Column:
    """Return the first record as defined by :func:`split_records`, or null if there is none."""
    return regexp_substr(text, lit(_RECORD_PATTERN))


def has_unescaped_quote(line: Column) -> Column:
    """Check whether a line has an unescaped quote. Only such lines can open or close a value."""
    return line.rlike(rf'\A{_QUOTED_BODY_PATTERN}"')


def leaves_quote_open(line: Column) -> Column:
    """Check whether a record's first line leaves a quote open, which a later line may close."""
    return line.rlike(rf"\A{_UNCLOSED_QUOTE_PATTERN}")


def closes_quote(line: Column) -> Column:
    """Check whether a line closes a quote opened on an earlier line."""
    return line.rlike(rf"\A{_CLOSED_QUOTE_PATTERN}")


def closes_and_reopens_quote(line: Column) -> Column:
    """Check whether a line closes one quote (see :func:`closes_quote`) and leaves another open."""
    return line.rlike(rf"\A{_CLOSED_QUOTE_PATTERN}{_UNCLOSED_QUOTE_PATTERN}")


def _unquote(field: Column) -> Column:
    inner = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(
        field.startswith('"') & matches(field, f'"{_QUOTED_BODY_PATTERN}"'), inner
    ).otherwise(field)


def split_fields(record: Column) -> Column:
    """Split a record into unquoted values. Most records have no quotes and use a plain split."""
    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_FIELD_PATTERN})")
    )
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def value_at(values: Column, position: Column) -> Column:
    """Return the value at the 1-based ``position``, or null if it is empty or out of bounds."""
    return nullif(try_element_at(values, position), lit(""))
