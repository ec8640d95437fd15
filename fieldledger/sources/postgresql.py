"""Translate a PostgreSQL query into equivalent Spark SQL.

Translation is token-level only; Spark parses and plans the query. The following syntax is supported:

- ``"Quoted Identifiers"`` keep their case, and all other identifiers are lowercased.
- In ``'string literals'`` a backslash is a literal character and a doubled quote is an escaped quote.
- ``::text``, ``::bigint`` and ``::json->>'key'`` may follow an identifier, a literal, a function call,
  a parenthesised expression or a ``CASE`` expression.
- ``concat`` treats null as an empty string.

An output column that is cast to ``bigint`` loses its name, so give it an alias.
"""

import re

from fieldledger.functions.integers import to_integer_sql
from fieldledger.functions.labels import json_label_sql
from fieldledger.functions.text import quote_identifier, quote_literal

_LITERAL = r"'(?:[^']|'')*'"
_QUOTED = r'"(?:[^"]|"")*"'
_COMMENT_PATTERN = re.compile(rf"({_LITERAL}|{_QUOTED})|--[^\n]*|/\*.*?\*/", re.DOTALL)

# Keywords that can precede an opening parenthesis without forming a function call.
_KEYWORDS = "select|distinct|all|from|on|where|by|having|case|when|then|else|and|or|not|between|like|ilike|limit|offset"

_TOKEN_PATTERN = re.compile(
    rf"::\s*jsonb?\s*->>\s*(?P<member>{_LITERAL})|::\s*(?P<type>\w+(?:\s*\([\d\s,]+\))?)"
    rf"|(?P<literal>{_LITERAL})|(?:{_KEYWORDS})\b|(?:{_QUOTED}|[\w.])+(?:\s*\()?|\S",
    re.IGNORECASE,
)


def translate_to_spark_sql(query: str, strict: bool = False) -> str:
    """Translate ``query`` to Spark SQL. Casting an invalid value returns null, or fails the query if ``strict``."""
    query = _COMMENT_PATTERN.sub(lambda match: match[1] or " ", query)
    # A cast applies to ``output[operand_start:]``. ``group_starts`` is a stack of unclosed parenthesis and CASE offsets.
    output = ""
    operand_start = 0
    group_starts = []
    cursor = 0
    for token in _TOKEN_PATTERN.finditer(query):
        output = output + query[cursor : token.start()]
        cursor = token.end()
        token_text = token[0].lower()
        if token_text.startswith("::"):
            output = output[:operand_start] + _translate_cast(
                output[operand_start:], token, strict
            )
            continue
        operand_start = (
            group_starts.pop()
            if token_text in (")", "end") and group_starts
            else len(output)
        )
        if token_text == "case" or token_text.endswith("("):
            group_starts.append(operand_start)
        output += _translate_token(token)
    return output


def _translate_cast(operand: str, token: re.Match, strict: bool) -> str:
    if token["member"]:
        return json_label_sql(operand, _unquote(token["member"]), strict=strict)
    target_type = token["type"].lower()
    if target_type == "bigint":
        return to_integer_sql(operand, strict=strict)
    return f"{operand}::{'string' if target_type == 'text' else target_type}"


def _translate_token(token: re.Match) -> str:
    if token["literal"]:
        return quote_literal(_unquote(token["literal"]))
    if re.fullmatch(r"concat\s*\(", token[0].lower()):
        return "concat_ws('', "
    parts = re.split(f"({_QUOTED})", token[0])
    return "".join(
        quote_identifier(_unquote(part)) if index % 2 else part.lower()
        for index, part in enumerate(parts)
    )


def _unquote(text: str) -> str:
    return text[1:-1].replace(2 * text[0], text[0])
