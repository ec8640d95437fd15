"""Tests for report files in the source database's PostgreSQL dialect. The people and malformed labels are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fieldledger.cli import main
from fieldledger.errors import MalformedValueError
from fieldledger.functions.integers import round_to_integer, to_integer
from fieldledger.functions.labels import json_label
from fieldledger.jobs.exports import officer_contacts_export
from fieldledger.sinks.datasets import open_dataset
from fieldledger.sources import open_source
from fieldledger.sources.named_sql import run_sql
from tests.comparing import assert_same_rows

CONTACTS_DATASET = "officer_contacts_2025-01-15"

EXPECTED_BY_EXPRESSION = {
    "' +007 '::bigint": 7,
    "'34.5'::bigint": None,
    "'9223372036854775808'::bigint": None,
    "2.5::bigint": 3,
    "2.5::double::BIGINT": 2,
    "2.449::decimal(5, 2)::bigint": 2,
    "1 + '2' :: bigint * 3": 7,
    "('1' || '2')::bigint::text": "12",
    "coalesce(NULL, trim(' 5'))::bigint": 5,
    "coalesce (NULL, '5')::bigint": 5,
    "CASE WHEN (1 < 2) THEN ('8')::bigint END": 8,
    "CASE WHEN 1 <= 2 THEN '8' END::bigint": 8,
    "concat('a', NULL, 1::text, 2)": "a12",
    "CONCAT ('a', NULL)": "a",
    """'{"A b": "x", "A b": "it''s"}'::json ->> 'A b'""": "it's",
    """('{"n": 4}'::jsonb->>'n')::bigint""": 4,
    """'{"n": "x"} y'::json->>'n'""": None,
    r"""'"A"::text; -- it''s ${x} \'""": r""""A"::text; -- it's ${x} """ + "\\",
    """'1' /* it's "A"::bigint; */ || '2' -- don't "\n""": "12",
}


def test_postgresql_expressions_evaluate_to_expected_values(spark, empty_tables):
    query = (
        "SELECT "
        + ", ".join(
            f"{expression} AS c{n}"
            for n, expression in enumerate(EXPECTED_BY_EXPRESSION)
        )
        + ";"
    )
    assert (
        dict(
            zip(
                EXPECTED_BY_EXPRESSION,
                run_sql(
                    open_source(spark, empty_tables), query, postgresql=True
                ).first(),
            )
        )
        == EXPECTED_BY_EXPRESSION
    )


def test_only_unquoted_column_aliases_are_lowercased(spark, empty_tables):
    query = '''SELECT b."id" AS "Beneficiary", nid Card, age "it's `a` ""b""" FROM "core"."beneficiary" B'''
    report_df = run_sql(open_source(spark, empty_tables), query, postgresql=True)
    assert report_df.columns == ["Beneficiary", "card", 'it\'s `a` "b"']


def test_casts_match_column_functions(spark, medium_tables):
    source = open_source(spark, medium_tables)
    numbers_df = run_sql(
        source,
        "SELECT id, age::bigint, land_size_cultivated::bigint FROM beneficiary",
        postgresql=True,
    )
    expected_columns = (
        "id",
        to_integer(F.col("age")),
        round_to_integer(F.col("land_size_cultivated")),
    )
    assert_same_rows(numbers_df, source.table("beneficiary").select(*expected_columns))
    labels_df = run_sql(
        source,
        "SELECT value_label, value_label::json->>'English' FROM xform_extracted",
        postgresql=True,
    )
    assert_same_rows(
        labels_df,
        source.table("xform_extracted").select(
            "value_label", json_label(F.col("value_label"))
        ),
    )


def write_programme_tables(tables, officer_uid: str) -> str:
    """Write tables where person 1 is valid, person 2 has an unparseable age and person 3 has a malformed label."""
    beneficiaries = [
        {"id": 1, "age": "30"},
        {"id": 2, "age": "40 yrs"},
        {"id": 3, "education_id": "x"},
    ]
    code = {
        "xform_id": 528,
        "field_name": "m_info/b_info/education",
        "value_text": "x",
        "value_label": "{",
    }
    members = [
        {"group_uid": "9", "member_uid": uid, "is_cashier": uid == officer_uid}
        for uid in "123"
    ]
    return tables(
        beneficiary=beneficiaries,
        xform_extracted=[code],
        group_register=[{"id": 9}],
        groups_members=members,
    )


@pytest.mark.parametrize("officer, problem", [("2", "40 yrs"), ("3", "malformed JSON")])
def test_strict_export_fails_on_malformed_value_in_output(
    spark, tables, out, officer, problem
):
    with pytest.raises(MalformedValueError, match=problem):
        officer_contacts_export(
            spark, write_programme_tables(tables, officer), out, strict=True
        )
    assert not Path(out, CONTACTS_DATASET).exists()


def test_strict_export_ignores_filtered_out_values_and_preserves_column_names(
    spark, tables, out
):
    cli_args = [
        "--tables",
        write_programme_tables(tables, "1"),
        "--out",
        out,
        "--date",
        "2025-01-15",
    ]
    assert (
        main(["sql", "officer_contacts", "--postgresql", "--strict", *cli_args], spark)
        == 0
    )
    exported_df = open_dataset(spark, out, CONTACTS_DATASET).read()
    assert exported_df.columns[1:7] == [
        "Group name",
        "Name",
        "Father/Husband Name",
        "Age",
        "Education label",
        "mobile",
    ]
    assert_same_rows(
        exported_df, [("1", None, "  ", None, 30, None, None, None, True, None)]
    )
