"""Numeric parsing for scraped text.

Spark's cast is too permissive (``NaN``, ``1e3``) or raises, depending on ANSI mode, so input is
validated with a regex first. Surrounding spaces are ignored and invalid values become null. The
functions take column names and build SQL expressions because they run on dozens of columns at once.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_INTEGER = r"^ *[+-]?[0-9]{1,9} *\z"
_DECIMAL = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+) *\z"
_CLOCK = r"^ *[0-9]{1,6}:[0-9]{1,6}(?::| *\z)"


def _if_matching(text_expr: str, pattern: str, value_expr: str) -> Column:
    return expr(f"CASE WHEN {text_expr} RLIKE r'{pattern}' THEN {value_expr} END")


def _if_finite(value_expr: str) -> str:
    return f"CASE WHEN abs({value_expr}) < double('infinity') THEN {value_expr} END"


def read_int(column: str) -> Column:
    """Parse an integer with an optional sign and one to nine digits."""
    return _if_matching(f"`{column}`", _INTEGER, f"int(`{column}`)")


def read_grouped_int(column: str) -> Column:
    """Parse an integer with optional comma separators, such as ``18,997``."""
    digits = f"replace(`{column}`, ',', '')"
    return _if_matching(digits, _INTEGER, f"int({digits})")


def read_double(column: str) -> Column:
    """Parse a finite double with an optional sign and decimal point, such as ``.512``."""
    return _if_matching(f"`{column}`", _DECIMAL, _if_finite(f"double(`{column}`)"))


def clock_seconds(column: str) -> Column:
    """Convert a duration like ``34:12`` to seconds, ignoring anything after a second colon."""
    minutes = f"substring_index(`{column}`, ':', 1)"
    seconds = f"substring_index(substring_index(`{column}`, ':', 2), ':', -1)"
    return _if_matching(f"`{column}`", _CLOCK, f"60 * int({minutes}) + int({seconds})")


def finite(column: str) -> Column:
    """Replace infinite values and NaN (which Spark sorts above infinity) with null."""
    return expr(_if_finite(f"`{column}`"))
