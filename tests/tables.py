"""Test table generators and I/O helpers. All names, numbers and corrupted text are synthetic."""

import random
import uuid
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from fieldledger.programme import (
    CODED_QUESTIONS,
    FARM_LISTS,
    HOUSEHOLD_FORM,
    START_DATE_COLUMNS,
)
from fieldledger.sources.schemas import SCHEMAS

FREE_TEXT = [
    None,
    "",
    " ",
    "Ana",
    " ana ",
    "ANA",
    "Anna",
    "An",
    "Ané",
    "Ané",
    "ঘাণ",
    "a😀",
    'a,"b"',
    "a\\",
    "=1+1",
    "=",
]
CONTROL_TEXT = [
    "a\r\nb",
    "\rb",
    "a\x01",
    "\x00",
    "\t",
    "\\N",
    "null",
    "#1",
    "\ufeffa",
    '""',
]
UNPARSEABLE_UIDS = [
    None,
    "",
    "n/a",
    "7.0",
    "B-7",
    "٧",
    "\x017",
    "9223372036854775808",
    "- 7",
]
NUMBERS = [
    None,
    "",
    "N/A",
    "123",
    "1234",
    "0000000000",
    "0123456789",
    "01234-56789",
    "0123456780",
    "৯123456789",
]
SIZES = [
    None,
    0.0,
    -1.0,
    0.5,
    1.5,
    2.5,
    -2.5,
    34.6,
    7.25,
    99999.0,
    1e19,
    float("nan"),
    float("inf"),
]
DAYS = [
    date(2023, 1, 31),
    date(2023, 12, 1),
    date(2024, 1, 1),
    date(2024, 2, 29),
    date(2042, 7, 1),
]
CODES = [None, "", "1", "1", "2", "2", "3", "1 ", "female", "FEMALE", "99"]
LABELS = [
    None,
    "",
    "null",
    '"text"',
    '["a"]',
    "{}",
    '{"English": "Yes", "Bangla": "\\u0996"}',
    '{"English": "No", "Bangla": ""}',
    ' {"English": ""} ',
    '{"English": "Old", "English": "New"}',
    '{"English": "Gone", "English": null}',
    '{"English": 12, "Bangla": true}',
    '{"english": "lower", "Nested": {"English": "deep"}}',
    '{"English": "Cut',
    '{"English": "Tail"} x',
    '{"English": "Comma",}',
    "{'English': 'Single'}",
]
FORMS = [
    None,
    "",
    '<data><inputs><item name="seed" qty="3"/><item name="seed" qty="x"/></inputs></data>',
    '<data><inputs><item name="net" qty="1"',
    "<data><notes>" + "n" * 32_768 + "</notes></data>",
]


def write_tables(folder: Path, files: int = 1, **relations: list[dict]) -> str:
    """Write every relation under ``folder``, distributing its rows round-robin across ``files`` Parquet files."""
    for relation in SCHEMAS:
        for file_index in range(files):
            add_file(folder, relation, relations.get(relation, [])[file_index::files])
    return str(folder)


def add_file(folder: Path | str, relation: str, rows: list[dict]) -> Path:
    """Append ``rows`` to ``relation`` as a new Parquet file and return its path."""
    path = Path(folder, f"{relation}.parquet", f"{uuid.uuid4().hex}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[relation])), path)
    return path


def read_rows(folder: str, relation: str) -> list[dict]:
    """Read a relation's rows with PyArrow, bypassing Spark."""
    return pq.read_table(Path(folder, f"{relation}.parquet")).to_pylist()


def make_edge_case_relations(seed: int = 0) -> dict[str, list[dict]]:
    """Generate small relations with nulls, duplicates, orphaned foreign keys and malformed text.

    Join keys are skewed: about a third of each foreign key's values reference id 1.
    """
    rng = random.Random(seed)
    pick = rng.choice

    def random_id(max_id: int) -> int:
        return pick([1, rng.randint(-2, max_id), rng.randint(-2, max_id)])

    def random_uid(max_id: int) -> str | None:
        row_id = random_id(max_id)
        return pick(
            [
                *[str(row_id)] * 9,
                f"{row_id:04d}",
                f" {row_id:+d}\n",
                pick(UNPARSEABLE_UIDS),
            ]
        )

    def random_timestamp() -> datetime:
        day = pick(
            [
                datetime(2023, 12, 28),
                datetime(2024, 3, 10),
                datetime(2024, 11, 30),
                datetime(2024, 12, 30),
            ]
        )
        return day + timedelta(
            hours=pick([-24, 0, 1, 2, 3, 24, 48, 168]), microseconds=pick([-1, 0, 0, 1])
        )

    def make_beneficiary(row_id: int) -> dict:
        return {
            "id": row_id,
            "village_beneficiary": pick(
                [None, "", "Unknown", "Unknown", " unknown", "Hill"]
            ),
            "fathersname": pick([None, "Omar", " OMAR"]),
            "b_first_name": pick(FREE_TEXT),
            "b_last_name": pick([None, "Roy", "Ray"]),
            "b_middle_name": pick(FREE_TEXT + CONTROL_TEXT),
            "nid": pick([*NUMBERS, *(f"{rng.randint(1, 40):010d}" for _ in range(20))]),
            "b_mobile_number": pick(
                [*NUMBERS, *(f"{rng.randint(1, 40):010d}" for _ in range(20))]
            ),
            "gender_label": pick([None, "Male", "Female", "Female", "female"]),
            "age": pick(
                [None, "14", "15", " 34", "+20", "020", "35", "34.5", "-1", "9" * 20]
            ),
            "land_size_cultivable": pick(SIZES),
            "land_size_cultivated": pick(SIZES),
            **{column: pick(CODES) for column in CODED_QUESTIONS},
            **{
                column: pick([None, "", "a", "A  b", " b c b", "é\tz"])
                for column in FARM_LISTS.values()
            },
        }

    def make_activity(row_id: int) -> dict:
        row = {}
        for column in SCHEMAS["project_activity"]:
            values_by_type = {
                "bigint": [None, 1, 1, 2, 3],
                "string": [None, "", "North", "north"],
            }
            row[column.name] = pick(
                values_by_type.get(column.dataType.simpleString(), [None])
            )
        for column in rng.sample(START_DATE_COLUMNS, pick([0, 1, 1, 1, 2])):
            row[column] = pick(DAYS)
        timestamps = {
            column: pick([None, random_timestamp(), random_timestamp()])
            for column in ("created_at", "updated_at", "deleted_at")
        }
        return {**row, **timestamps, "id": row_id, "xml": pick(FORMS)}

    def make_edit(edit_id: int) -> dict:
        overrides = {
            "district_id": pick([None, 1, 1, 1]),
            "tag_name": pick([None, None, None, ""]),
            "deleted_at": None,
        }
        return {
            **make_activity(random_id(60)),
            **pick([overrides, overrides, {}]),
            "edit_id": edit_id,
            "updated_at": random_timestamp(),
        }

    def make_membership() -> dict:
        role_flags = {
            flag: pick([None, False, False, True])
            for flag in ("is_president", "is_cashier", "is_secretary")
        }
        return {
            "group_uid": random_uid(30),
            "member_uid": random_uid(90),
            "member_id": pick([None, 1, 2]),
            **role_flags,
        }

    def make_code_label() -> dict:
        return {
            "xform_id": pick([None, 1, HOUSEHOLD_FORM, HOUSEHOLD_FORM]),
            "field_name": pick([None, "other", *CODED_QUESTIONS.values()]),
            "value_text": pick(CODES),
            "value_label": pick(LABELS),
        }

    relations = {
        "beneficiary": [
            make_beneficiary(row_id)
            for row_id in [*range(-1, 80), 1, 2, 2, 5, 10, 2**62]
        ],
        "group_register": [
            {"id": row_id, "group_name": pick(FREE_TEXT)}
            for row_id in [*range(26), 1, 3, 99]
        ],
        "groups_members": [make_membership() for _ in range(150)],
        "xform_extracted": [make_code_label() for _ in range(130)],
        "project_activity": [
            make_activity(row_id) for row_id in [*range(-1, 50), 1, 1, 4, 9, 999]
        ],
        "project_activity_edits": [make_edit(edit_id) for edit_id in range(120)],
        "project_members": [
            {
                "project_uid": random_uid(60),
                "member_uid": random_uid(90),
                "created_at": pick([None, *(random_timestamp() for _ in range(6))]),
            }
            for _ in range(500)
        ],
    }
    return {
        name: rows + rng.sample(rows, len(rows) // 10)
        for name, rows in relations.items()
    }
