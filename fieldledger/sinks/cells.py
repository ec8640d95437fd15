"""Serialise rows to and from spreadsheet cell XML using Spark's built-in string functions.

Values are never truncated or rounded. A number or date that a sheet cannot represent is stored as text.
Text that exceeds the cell limit overflows into continuations after the last column. Each continuation is
a pair of cells holding the column name and the next chunk of text.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldledger.functions.text import quoted

# Sheet limits: rows, UTF-16 code units per cell, digits of numeric precision, and the earliest reliable date.
ROW_LIMIT = 1_048_576
CELL_LIMIT = 32_767
DIGIT_LIMIT = 15
FIRST_DATE = "1900-03-01"

CONTINUATION_HEADINGS = ("Continued column", "Continued text")

# A chunk of this length fits in a cell even if every character takes two UTF-16 code units.
_TEXT_CHUNK_LENGTH = CELL_LIMIT // 2

_EXACT_NUMERIC_TYPES = ["tinyint", "smallint", "int", "bigint", "decimal"]
_FLOAT_TYPES = ["float", "double"]
_DATETIME_TYPES = ["date", "timestamp_ntz"]

_XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;"}

# Characters that XML cannot preserve are escaped as _xHHHH_, as is an underscore that could start such a sequence.
_NEEDS_ESCAPE_PATTERN = r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4})"
_ESCAPE_SEQUENCE_PATTERN = r"_x[0-9A-Fa-f]{4}_"

_TEXT_TAGS = '<c t="inlineStr"><is><t xml:space="preserve">', "</t></is></c>"


def is_supported_type(dtype: str) -> bool:
    """Return whether the Spark type ``dtype`` can be written to a spreadsheet cell."""
    return dtype.partition("(")[0] in (
        "string",
        "boolean",
        *_EXACT_NUMERIC_TYPES,
        *_FLOAT_TYPES,
        *_DATETIME_TYPES,
    )


def build_header_cells(
    spark: SparkSession, column_names: Sequence[str]
) -> tuple[str, str]:
    """Return the header cell XML for the data columns and for one continuation pair."""
    cells = (
        _build_text_cells(F.lit(list(headings)))
        for headings in (column_names, CONTINUATION_HEADINGS)
    )
    return tuple(spark.sql("VALUES (0)").select(*cells).first())


def to_cells(df: DataFrame, *passthrough_columns: Column) -> DataFrame:
    """Return ``passthrough_columns``, then each row's ``cells`` as UTF-8 XML and its ``continuations`` count."""
    dtypes = F.lit([dtype.partition("(")[0] for _, dtype in df.dtypes])
    column_names = F.lit(df.columns)
    df = df.select(
        *passthrough_columns,
        F.array(*(quoted(name).cast("string") for name in df.columns)).alias("values"),
    )
    cells = F.transform(
        "values", lambda value, index: _cell(value, F.get(dtypes, index))
    )
    continuations = F.transform(
        "values",
        lambda text, index: _build_continuation_cells(text, F.get(column_names, index)),
    )
    continuations = F.when(
        F.exists("values", _exceeds_cell_limit),
        F.flatten(F.array_compact(continuations)),
    )
    return df.select(
        *df.columns[:-1],
        F.concat_ws("", cells, continuations).cast("binary").alias("cells"),
        F.zeroifnull(F.array_size(continuations)).alias("continuations"),
    )


def from_cells(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse the ``cells`` column produced by ``to_cells`` back into rows with the given ``schema``."""
    values = F.transform(F.split("cells", "</c>"), _extract_cell_text)
    df = df.select(values.alias("values"))

    def append_continuations(text: Column, index: Column) -> Column:
        offsets = F.sequence(F.lit(len(schema)), F.size("values") - 2, F.lit(2))
        matching_offsets = F.filter(
            offsets,
            lambda offset: F.get("values", offset) == F.get(F.lit(schema.names), index),
        )
        return F.concat(
            text,
            F.array_join(
                F.transform(
                    matching_offsets, lambda offset: F.get("values", offset + 1)
                ),
                "",
            ),
        )

    full_values = F.when(
        F.size("values") > len(schema) + 1, F.transform("values", append_continuations)
    ).otherwise(F.col("values"))
    df = df.select(full_values.alias("values"))
    return df.select(
        *(
            df["values"][index].cast(field.dataType).alias(field.name)
            for index, field in enumerate(schema)
        )
    )


def _cell(value: Column, dtype: Column) -> Column:
    is_number = dtype.isin(_EXACT_NUMERIC_TYPES) & (
        F.length(value) <= DIGIT_LIMIT
    ) | dtype.isin(_FLOAT_TYPES) & value.rlike(r"\d$")
    return (
        F.when(value.isNull(), "<c></c>")
        .when(
            _exceeds_cell_limit(value),
            _build_text_cell(value.substr(1, _TEXT_CHUNK_LENGTH)),
        )
        .when(dtype == "string", _build_text_cell(value))
        .when(is_number, _wrap_in_tags(value, "<c><v>"))
        .when(
            dtype == "boolean",
            _wrap_in_tags((value == "true").cast("int").cast("string"), '<c t="b"><v>'),
        )
        .when(
            ~dtype.isin(_DATETIME_TYPES) | (value < FIRST_DATE),
            _wrap_in_tags(value, *_TEXT_TAGS),
        )
        .when(dtype == "date", _wrap_in_tags(value, '<c t="d" s="1"><v>'))
        .otherwise(
            _wrap_in_tags(
                F.replace(value, F.lit(" "), F.lit("T")), '<c t="d" s="2"><v>'
            )
        )
    )


def _extract_cell_text(cell: Column) -> Column:
    """Extract and unescape the text inside a cell's innermost tags; an empty cell has no closing tag and yields null."""
    text = F.when(
        cell.contains("</"),
        F.substring_index(F.substring_index(cell, "</", 1), ">", -1),
    )
    xml_unescaped = _replace_sequentially(
        text, {entity: char for char, entity in reversed(_XML_ENTITIES.items())}
    )
    fully_unescaped = _replace_matches(
        xml_unescaped,
        _ESCAPE_SEQUENCE_PATTERN,
        lambda match: F.decode(F.unhex(match.substr(3, 4)), "UTF-16BE"),
    )
    return F.when(cell.contains("&") | cell.contains("_x"), fully_unescaped).otherwise(
        text
    )


def _exceeds_cell_limit(text: Column) -> Column:
    return (F.octet_length(text) > CELL_LIMIT) & (
        F.length(F.encode(text, "UTF-16LE")) > 2 * CELL_LIMIT
    )


def _build_continuation_cells(text: Column, column_name: Column) -> Column:
    chunk_starts = F.when(
        _exceeds_cell_limit(text),
        F.sequence(
            F.lit(_TEXT_CHUNK_LENGTH + 1), F.length(text), F.lit(_TEXT_CHUNK_LENGTH)
        ),
    )
    pairs = F.transform(
        chunk_starts,
        lambda start: F.array(
            column_name, F.substring(text, start, _TEXT_CHUNK_LENGTH)
        ),
    )
    return F.transform(pairs, _build_text_cells)


def _replace_sequentially(text: Column, replacements: Mapping[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _replace_matches(
    text: Column, pattern: str, replace_fn: Callable[[Column], Column]
) -> Column:
    replacements = F.transform(
        F.regexp_extract_all(text, F.lit(pattern), 0), replace_fn
    )
    return F.array_join(
        F.zip_with(
            F.split(text, pattern),
            replacements,
            lambda segment, replacement: F.concat_ws("", segment, replacement),
        ),
        "",
    )


def _wrap_in_tags(
    value: Column, opening_tags: str, closing_tags: str = "</v></c>"
) -> Column:
    return F.concat(F.lit(opening_tags), value, F.lit(closing_tags))


def _build_text_cell(text: Column) -> Column:
    xml_escaped = _replace_sequentially(text, _XML_ENTITIES)
    fully_escaped = _replace_matches(
        xml_escaped,
        _NEEDS_ESCAPE_PATTERN,
        lambda match: F.format_string("_x%04X_", F.ascii(match)),
    )
    return _wrap_in_tags(
        F.when(text.rlike(f"[&<>]|{_NEEDS_ESCAPE_PATTERN}"), fully_escaped).otherwise(
            text
        ),
        *_TEXT_TAGS,
    )


def _build_text_cells(texts: Column) -> Column:
    return F.array_join(F.transform(texts, _build_text_cell), "")
