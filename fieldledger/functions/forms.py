"""Parsing of the XML form submitted with each activity.

Spark's ``xpath`` fails the whole job on a single malformed form and ``from_xml`` accepts some malformed
ones, so well-formedness is checked by the standard library's parser, in Arrow batches.
"""

from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldledger.session import register_pickle_by_value

register_pickle_by_value(__name__)

_ITEM_PATH = ["data", "inputs", "item"]


def input_items(form: Column) -> Column:
    """Extract ``name`` and ``qty`` from each ``/data/inputs/item``; null for a missing or malformed form."""
    return F.arrow_udf(_parse_forms, "array<struct<name:string,qty:string>>")(form)


def _parse_forms(forms: pa.Array) -> pa.Array:
    return_type = pa.list_(pa.struct([("name", pa.string()), ("qty", pa.string())]))
    return pa.array(
        [None if form is None else _parse_form(form) for form in forms.to_pylist()],
        return_type,
    )


def _parse_form(form: str) -> list[tuple[str | None, str | None]] | None:
    path, items = [], []

    def handle_start_element(tag: str, attributes: dict[str, str]) -> None:
        path.append(tag)
        if path == _ITEM_PATH:
            items.append((attributes.get("name"), attributes.get("qty")))

    def reject_doctype(*_declaration) -> None:
        raise expat.ExpatError(
            "a document type may define entities that expand without limit"
        )

    parser = expat.ParserCreate()
    parser.StartElementHandler = handle_start_element
    parser.EndElementHandler = lambda _tag: path.pop()
    parser.StartDoctypeDeclHandler = reject_doctype
    try:
        parser.Parse(form, True)
    except expat.ExpatError:
        return None
    return items
