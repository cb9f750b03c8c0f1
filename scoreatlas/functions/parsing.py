"""Parse raw strings into typed values. Invalid input becomes null and never fails a job.

These expressions are kept short on purpose: ten of them end up in one generated method, and the JVM
does not JIT-compile methods larger than 8,000 bytes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only cast strings made of these characters. Spark's cast also accepts 'NaN' and Java literals such
# as '1d', and it handles other invalid input by catching an exception, which is slow.
_DECIMAL_CHARACTERS = r"^[-+.0123456789eE \t\n\x0B\f\r]++\z"


def _decimal_sql(column: str) -> str:
    return f"IF(`{column}` RLIKE r'{_DECIMAL_CHARACTERS}', try_cast(`{column}` AS DOUBLE), NULL)"


def number(column: str) -> Column:
    """Parse a decimal string as a finite double, ignoring surrounding whitespace."""
    # Modulo infinity leaves finite values unchanged and turns an overflow such as '1e999' into NaN.
    finite = f"nanvl({_decimal_sql(column)} % double('inf'), double(NULL))"
    # Fast path: most attendance codes are '1', which needs no parsing.
    return F.expr(f"IF(`{column}` = '1', 1D, {finite})")


def equals_number(column: str, value: int) -> Column:
    """Check whether a string is numerically equal to ``value``. Single-byte strings are compared without parsing."""
    return F.expr(
        f"IF(octet_length(`{column}`) = 1, `{column}` = '{value}', {_decimal_sql(column)} = {value})"
    )


def flag(column: str) -> Column:
    """Parse 1/t/true/y/yes as true and 0/f/false/n/no as false, ignoring case and surrounding whitespace."""
    return F.expr(rf"""CASE
            WHEN `{column}` = '0' THEN false
            WHEN `{column}` = '1' OR `{column}` RLIKE r'(?i)^\s*(1|t|true|y|yes)\s*\z' THEN true
            WHEN `{column}` RLIKE r'(?i)^\s*(0|f|false|n|no)\s*\z' THEN false
        END""")
