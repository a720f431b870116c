"""Column expressions for parsing CSV.

A quote starts a quoted field only when it is the field's first character. Elsewhere it is literal
text, as is a lone CR. All quantifiers are possessive, so matching takes linear time and constant
stack space regardless of field length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    split,
    substring,
    when,
)

QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
FIELD_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN}"?+)?+[^,\r\n]*+(?:\r(?!\n)[^,\r\n]*+)*+'

# Parser state at the end of a line: between records, inside a quoted field, or past a quoted
# field that was not closed at its end, after which the input cannot be parsed reliably.
CLOSED, OPEN, BROKEN = range(3)

_VALID_FIELD_PATTERN = rf'(?:"{QUOTED_CONTENT_PATTERN}"|(?!")[^,]*+)'
_ENDS_CLOSED_PATTERN = rf"\A(?:{_VALID_FIELD_PATTERN},)*+{_VALID_FIELD_PATTERN}\r?\z"
_ENDS_OPEN_PATTERN = rf'\A(?:{_VALID_FIELD_PATTERN},)*+"{QUOTED_CONTENT_PATTERN}\z'


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    quote_aware_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({FIELD_PATTERN}),"), 1
    )
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def unquote_field(field: Column) -> Column:
    """Unquote a well-formed field. An empty field becomes null; ``""`` becomes an empty string."""
    unquoted = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != "", field)


def quote_state_after(line: Column, state: int) -> Column:
    """Return the parser state at the end of a line that starts in state ``CLOSED`` or ``OPEN``."""
    text = concat(lit('"'), line) if state == OPEN else line
    return (
        when(~line.contains('"'), state)
        .when(text.rlike(_ENDS_CLOSED_PATTERN), CLOSED)
        .when(text.rlike(_ENDS_OPEN_PATTERN), OPEN)
        .otherwise(BROKEN)
        .cast("byte")
    )


def count_separators(line: Column, state: int) -> Column:
    """Count the field-separating commas in a line that starts in state ``CLOSED`` or ``OPEN``."""
    if state == OPEN:
        text = concat(lit('"'), line)
        plain_count = lit(0)
    else:
        text = line
        plain_count = octet_length(line) - octet_length(replace(line, lit(",")))
    quote_aware_count = regexp_count(text, lit(rf"\G{_VALID_FIELD_PATTERN},"))
    return when(line.contains('"'), quote_aware_count).otherwise(plain_count)
