"""String helpers for names, places, identifiers and word lists."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_IDENTIFIER_DIGITS = 10


def quoted(name: str) -> Column:
    """Return the column named exactly ``name``, even if it contains dots or backticks."""
    return F.col(quote_identifier(name))


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Quote ``text`` as a Spark SQL string literal, escaping ``${...}`` to prevent variable substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def concat_parts(*parts: Column) -> Column:
    """Join ``parts`` with single spaces; nulls become empty strings and keep their separator."""
    return F.concat_ws(
        " ", *(F.coalesce(part.cast("string"), F.lit("")) for part in parts)
    )


def folded(text: Column) -> Column:
    """Trim and lowercase ``text``; null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def tokenize_with_tags(columns_by_tag: Mapping[str, Column]) -> Column:
    """Split on spaces into distinct lowercase tokens, each prefixed with its column's tag; nulls yield no tokens."""

    def prefix_tokens(tag: str, text: Column) -> Column:
        return F.concat(
            F.lit(tag), F.replace(F.lower(text), F.lit(" "), F.lit(f" {tag}"))
        )

    tokens = F.split(
        F.concat_ws(
            " ", *(prefix_tokens(tag, text) for tag, text in columns_by_tag.items())
        ),
        " ",
    )
    return F.array_except(tokens, F.lit(["", *columns_by_tag]))


def identifier_digits(text: Column) -> Column:
    """Extract the digits of a national id or phone number; null if too short or an all-zero placeholder."""
    digits = F.regexp_replace(text, "[^0-9]+", "")
    return F.when(
        (F.length(digits) >= MIN_IDENTIFIER_DIGITS) & text.rlike("[1-9]"), digits
    )


def masked(text: Column, visible: int = 3) -> Column:
    """Mask all but the last ``visible`` characters, or the whole string if it is no longer than ``visible``."""
    length = F.length(text)
    visible_length = F.when(length > visible, visible).otherwise(0)
    return F.concat(
        F.repeat(F.lit("*"), length - visible_length), F.right(text, visible_length)
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or an empty string if there are none."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
