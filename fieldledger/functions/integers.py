"""Conversion of ids, ages and sizes to 64-bit integers, following the source database's cast semantics.

Strings are validated with a regex before casting. Spark's cast alone would also strip control
characters, and it creates an exception for each rejected value, which is very slow on invalid input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldledger.functions.text import quote_literal

_INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+\s*\z"
_LENIENT_LONG_PATTERN = r"\A\s*[+-]?0*[0-9]{1,19}\s*\z"
_CANONICAL_LONG_PATTERN = r"\A(?:-?[1-9][0-9]{0,18}|0)\z"
_LONG_LIMIT = 2.0**63


def looks_like_integer(text: Column) -> Column:
    """Check whether ``text`` is ASCII digits of any length, with an optional sign and surrounding whitespace."""
    return text.rlike(_INTEGER_PATTERN)


def exact_integer(text: Column) -> Column:
    """Parse ``text`` as an integer in canonical decimal form, so ``'007'`` returns null.

    Comparing an id with the result is equivalent to casting the id to a string and comparing it with ``text``.
    """
    return F.when(text.rlike(_CANONICAL_LONG_PATTERN), text.try_cast("bigint"))


def to_integer(text: Column, *, strict: bool = False) -> Column:
    """Parse ``'7'``, ``'007'``, ``'+7'`` or ``' 7 '`` as 7; invalid input returns null, or raises if ``strict``."""
    value = F.when(text.rlike(_LENIENT_LONG_PATTERN), text.try_cast("bigint"))
    if not strict:
        return value
    error = F.raise_error(F.concat(F.lit("not a 64-bit integer: "), text))
    return F.coalesce(value, F.when(text.isNotNull(), error))


def is_invalid_integer(text: Column) -> Column:
    """Check whether ``text`` is non-null but not a valid 64-bit integer."""
    return text.isNotNull() & to_integer(text).isNull()


def round_to_integer(number: Column, *, decimal: bool = False) -> Column:
    """Round to the nearest integer, or null if not representable in 64 bits; Spark's own cast would truncate.

    Ties round to even for floating-point columns and away from zero for decimal columns.
    """
    if decimal:
        return F.round(number).try_cast("bigint")
    rounded = F.rint(number)
    return F.when(
        (rounded >= -_LONG_LIMIT) & (rounded < _LONG_LIMIT), rounded.try_cast("bigint")
    )


def to_integer_sql(operand: str, *, strict: bool = False) -> str:
    """Build SQL that parses strings like ``to_integer`` and rounds numbers like ``round_to_integer``.

    The type of the SQL expression ``operand`` is a constant, so the optimiser keeps only one branch.
    """
    text = f"CAST({operand} AS STRING)"
    data_type = f"typeof({operand})"
    value = (
        f"CASE WHEN {data_type} IN ('float', 'double') THEN try_cast(rint(try_cast({operand} AS DOUBLE)) AS BIGINT)"
        f" WHEN {data_type} LIKE 'decimal%' THEN try_cast(try_cast({operand} AS DECIMAL(38)) AS BIGINT)"
        f" WHEN {data_type} <> 'string' OR {text} RLIKE {quote_literal(_LENIENT_LONG_PATTERN)} THEN try_cast({operand} AS BIGINT) END"
    )
    error = f"CASE WHEN {text} IS NOT NULL THEN raise_error('not a 64-bit integer: ' || {text}) END"
    return f"(coalesce({value}, {error}))" if strict else f"({value})"
