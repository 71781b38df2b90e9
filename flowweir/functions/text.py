"""Column expressions for splitting CSV lines and parsing numeric strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = (
    r"\A(?:[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|-?Inf)\z"
)

# Matches a field and its trailing comma. The field may be double-quoted, with inner quotes escaped by doubling.
CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into an array of fields, removing enclosing quotes and preserving whitespace.

    Avoids ``from_csv``, which does not expose the field count, drops NUL characters, and carries the rest of
    a line over into the next row after a U+FFFF.
    """

    def unquote(field: Column) -> Column:
        is_quoted = field.like('"%"')
        inner = field.substr(F.lit(2), F.length(field) - 2)
        return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(
            field
        )

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(CSV_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse text as the given type. Return null for empty strings and malformed or out-of-range numbers.

    A plain cast is too permissive: it accepts padding, '1d' and 'infinity', which indicate corrupt input.
    """
    if isinstance(data_type, StringType):
        return F.when(text != "", text)
    pattern = (
        INTEGER_PATTERN if isinstance(data_type, IntegralType) else DECIMAL_PATTERN
    )
    return F.when(text.rlike(pattern), text.try_cast(data_type.simpleString()))
