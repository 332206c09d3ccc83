"""Parse CSV lines and numbers, and format numbers and delimited lines.

Spark's CSV reader applies one header to a whole directory, silently repairs bad quoting and does not report field
counts. Deliveries need per-file headers, strict quoting and field counts, so lines are parsed with string functions.
The regexes use possessive quantifiers to keep matching linear and avoid stack overflows on long fields.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    concat_ws,
    format_string,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    transform,
    when,
)

_FIELD = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
_FIELD_WITHOUT_ESCAPES = r'"[^,"]*+"|[^,"]*+'

INTEGER_PATTERN = r"^ *+[+-]?+[0-9]++ *+\z"
NUMBER_PATTERN = (
    r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_NUMBER_PARTS = r"^ *+[+-]?+([0-9]*+)\.?+([0-9]*+)[eE]?+([+-]?+[0-9]*+)"


def _build_line_pattern(field: str) -> str:
    return rf"^(?:{field})(?:,(?:{field}))*+\z"


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def csv_fields(line: Column) -> Column:
    """Parse a CSV line into an array of unquoted fields, or null if its quoting is malformed.

    A quote inside an unquoted field, as in 5" wheel, is treated as a literal character.
    Most lines have no embedded commas or quotes, so they use a plain split as a fast path.
    """
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1)
    return (
        when(~line.contains('"'), split(line, ","))
        .when(
            line.rlike(_build_line_pattern(_FIELD_WITHOUT_ESCAPES)),
            split(replace(line, lit('"')), ","),
        )
        .when(line.rlike(_build_line_pattern(_FIELD)), transform(raw_fields, _unquote))
    )


def castable(number: Column) -> Column:
    """Make a well-formed numeric string safe to cast: '0' if it underflows a double, null if it overflows.

    Casting to decimal expands the exponent digit by digit, and would hang on input like 1e-99999999.
    """
    is_safe_to_cast = (
        ~number.contains("e") & ~number.contains("E") & (octet_length(number) < 300)
    )
    magnitude = F.abs(number.try_cast("double"))
    return (
        when(is_safe_to_cast, number)
        .when(magnitude == 0, "0")
        .when(magnitude < float("inf"), number)
    )


def integer_or_null(text: Column) -> Column:
    """Parse a string as an int, returning null if it is not an integer or overflows."""
    return when(text.rlike(INTEGER_PATTERN), text).try_cast("int")


def number_or_null(text: Column, data_type: str = "double") -> Column:
    """Parse a string as a finite ``data_type`` value; null for non-numeric text, blanks, 'nan', 'inf' and overflows."""
    return when(text.rlike(NUMBER_PATTERN), castable(text)).try_cast(data_type)


def decimal_places(number: Column) -> Column:
    """Return the minimum decimal scale that represents a well-formed numeric string exactly. It may be negative."""
    integer_part, fraction, exponent = (
        regexp_extract(number, _NUMBER_PARTS, group) for group in (1, 2, 3)
    )
    num_digits = length(rtrim(concat(integer_part, fraction), lit("0")))
    shift = coalesce(exponent.try_cast("double"), lit(0))
    return when(num_digits > 0, num_digits - length(integer_part) - shift).when(
        num_digits == 0, 0
    )


def fixed_point(number: Column, scale: int) -> Column:
    """Format a number as a locale-independent string with half-even rounding. Null becomes 'n/a'.

    Negative values that round to zero keep their sign, as in '-0.00'.
    """
    digits = format_string(f"%.{scale}f", bround(F.abs(number.cast("double")), scale))
    return (
        when(number < 0, concat(lit("-"), digits))
        .when(number >= 0, digits)
        .otherwise("n/a")
    )


def concat_with_terminator(fields: Sequence[Column], terminator: str = "\t") -> Column:
    """Concatenate fields into one line, appending the terminator to each. Null fields are skipped."""
    return concat_ws(terminator, *[field.cast("string") for field in fields], lit(""))
