"""Column expressions for parsing CSV text.

Fields are comma-delimited. A field that starts with a double quote extends to the closing quote and may contain
commas, line breaks and escaped (doubled) quotes. Quotes elsewhere are literal, and no other character is special.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers avoid backtracking and stack growth on long fields.
_OPEN_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_QUOTED_FIELD = rf'{_OPEN_QUOTED_FIELD}"'
_RECORD_START = rf"\A{BYTE_ORDER_MARK}?+"
_UNCLOSED_QUOTE_PATTERN = (
    rf'{_RECORD_START}(?:(?:{_QUOTED_FIELD}|(?!"))[^,]*+,)*+{_OPEN_QUOTED_FIELD}\z'
)
_WELL_FORMED_PATTERN = rf'{_RECORD_START}(?:(?:{_QUOTED_FIELD}|(?!")[^,]*+),)*+\z'


def ends_inside_quotes(line: Column, starts_inside: bool) -> Column:
    """Check whether a line ends inside a quoted field, given whether it starts inside one."""
    if starts_inside:
        return ~line.contains('"') | F.concat(F.lit('"'), line).rlike(
            _UNCLOSED_QUOTE_PATTERN
        )
    return line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)


def is_well_formed_record(text: Column) -> Column:
    """Check whether every quoted field is closed and followed by a comma or the end of the record."""
    return ~text.contains('"') | F.concat(text, F.lit(",")).rlike(_WELL_FORMED_PATTERN)


def split_fields(text: Column) -> Column:
    """Split a record into fields, preserving quotes. An empty record yields one empty field."""
    quote_aware_fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(f"({_QUOTED_FIELD}|[^,]*+),")
    )
    return F.when(text.contains('"'), quote_aware_fields).otherwise(F.split(text, ","))


def unquoted(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in a field from a well-formed record."""
    unescaped = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)
