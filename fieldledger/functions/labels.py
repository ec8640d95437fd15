"""Parsing of answer labels, stored as JSON objects that map language to text.

Spark's JSON functions are more permissive than the source database, and for duplicate keys
``get_json_object`` returns the first value whereas the database returns the last. These expressions
match the database's behaviour and run entirely in the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fieldledger.functions.text import quote_identifier, quote_literal
from fieldledger.programme import DEFAULT_LANGUAGE

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_TOKEN = r'"(?:[^"\\]++|\\.)*+"'


def is_json(text: Column) -> Column:
    """Check whether ``text`` is exactly one standard JSON value; null for null input.

    Spark stops parsing after the first value, so the text is wrapped in an array with its own digest as
    a sentinel. There is no trailing content only if the digest is parsed as the second of two elements.
    """
    digest = F.sha1(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]'))
    elements = F.from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS)
    return F.when(text.isNotNull(), F.slice(elements, 2, 2).eqNullSafe(F.array(digest)))


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is a well-formed JSON object."""
    return text.rlike(r"\A\s*\{") & is_json(text)


def json_label(
    text: Column, language: str = DEFAULT_LANGUAGE, *, strict: bool = False
) -> Column:
    """Extract the top-level field for ``language`` as a string; null if it is missing or JSON null.

    Malformed JSON also returns null, or fails the query if ``strict``.
    """
    schema = StructType([StructField(language, StringType())])
    label = F.when(
        is_json(text), F.from_json(text, schema, _STRICT_JSON_OPTIONS)[language]
    )
    if strict:
        return label.when(
            text.isNotNull(), F.raise_error(F.concat(F.lit("malformed JSON: "), text))
        )
    return label


def json_label_sql(operand: str, language: str, *, strict: bool = False) -> str:
    """Build the SQL equivalent of ``json_label`` for the SQL expression ``operand``."""
    options = "map({})".format(
        ", ".join(
            quote_literal(part)
            for option in _STRICT_JSON_OPTIONS.items()
            for part in option
        )
    )
    text = f"CAST({operand} AS STRING)"
    field = quote_identifier(language)
    elements = f"""from_json('[' || {text} || ',"' || sha1({text}) || '"]', 'array<string>', {options})"""
    label = f"from_json({text}, {quote_literal(f'{field} string')}, {options}).{field}"
    error_branch = (
        f" WHEN {text} IS NOT NULL THEN raise_error('malformed JSON: ' || {text})"
        if strict
        else ""
    )
    return f"(CASE WHEN slice({elements}, 2, 2) = array(sha1({text})) THEN {label}{error_branch} END)"


def translations(text: Column) -> Column:
    """Return a map of the JSON object's string-valued fields; null if ``text`` is not a JSON object."""
    fields = F.from_json(text, "map<string,string>", _STRICT_JSON_OPTIONS)
    # After blanking every string token, a value parses as empty only if it was a JSON string.
    blanked_fields = F.from_json(
        F.regexp_replace(text, _STRING_TOKEN, '""'), "map<string,string>"
    )
    keys = F.map_keys(fields)

    def should_keep_entry(entry: Column, index: Column) -> Column:
        has_later_duplicate = F.array_contains(
            F.slice(keys, index + 2, F.size(keys)), entry["key"]
        )
        return (F.get(F.map_values(blanked_fields), index) == "") & ~has_later_duplicate

    return F.when(
        is_json_object(text),
        F.map_from_entries(F.filter(F.map_entries(fields), should_keep_entry)),
    )
