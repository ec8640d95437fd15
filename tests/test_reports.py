"""Tests for the two daily reports: business rules on small, hand-checkable inputs, and query plans."""

import re

import pytest
from fieldledger.plans.reach.breakdowns import (
    reach_by_geography,
    reach_by_project_agency_type,
    top_activities_per_district,
)
from fieldledger.plans.reach.estimates import verification_sample
from fieldledger.plans.reach.over_time import reach_by_month
from fieldledger.plans.reports.listing import beneficiary_report
from fieldledger.plans.tracing.activity_steps import activities_newest_first
from fieldledger.programme import CODED_QUESTIONS, HOUSEHOLD_FORM
from tests.comparing import assert_same_rows
from tests.tables import read_rows


def code(column: str, value: str, label: str, form: int = HOUSEHOLD_FORM) -> dict:
    return {
        "xform_id": form,
        "field_name": CODED_QUESTIONS[column],
        "value_text": value,
        "value_label": label,
    }


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_beneficiary_report_fans_out_on_groups_and_duplicate_codes_of_unselected_columns(
    spark, tables
):
    source = tables(
        beneficiary=[
            {"id": 7, "education_id": "1", "land_unit_id": "3"},
            {"id": 8, "education_id": "2"},
        ],
        group_register=[
            {"id": 1, "group_name": "North"},
            {"id": 2, "group_name": "South"},
        ],
        groups_members=[
            {"group_uid": "1", "member_uid": "7", "member_id": 70},
            {"group_uid": "2", "member_uid": "7"},
            {"group_uid": "1", "member_uid": "008"},
            {"group_uid": "01", "member_uid": "8"},
        ],
        xform_extracted=[
            code("education_id", "1", '{"English": "Primary", "French": "Primaire"}'),
            code("education_id", "2", '{"English": "Of another form"}', form=1),
            *[code("land_unit_id", "3", '{"English": "Acre"}')] * 2,
        ],
    )
    report_df = beneficiary_report(spark, source)
    assert len(report_df.columns) == 23
    assert_same_rows(
        report_df.select("id", "Education label", "Group name", "Bid"),
        [(7, "Primary", "North", 70), (7, "Primary", "South", None)] * 2
        + [(8, None, None, None)],
    )
    french_df = beneficiary_report(spark, source, "French")
    assert {row["Education label"] for row in french_df.collect()} == {"Primaire", None}


def test_activities_are_sorted_by_id_descending(spark, small_tables, uncoalesced):
    expected = sorted(
        (row["id"] for row in read_rows(small_tables, "project_activity")), reverse=True
    )
    assert [
        row.id for row in activities_newest_first(spark, small_tables).collect()
    ] == expected


def test_beneficiary_report_keeps_person_with_only_orphaned_memberships(
    spark, tables, as_if_large
):
    source = tables(
        beneficiary=[{"id": 7}],
        groups_members=[{"group_uid": "404", "member_uid": "7"}] * 50,
    )
    assert beneficiary_report(spark, source).select("id", "Group name").collect() == [
        (7, None)
    ]


def test_beneficiary_report_pushes_down_form_filter_and_avoids_shuffle_for_small_tables(
    spark, small_tables, plan_of
):
    plan = plan_of(beneficiary_report(spark, small_tables))
    assert f"EqualTo(xform_id,{HOUSEHOLD_FORM})" in plan
    assert "hashpartitioning" not in plan and "Python" not in plan


@pytest.mark.parametrize("report", [beneficiary_report])
def test_no_broadcast_above_size_threshold(
    spark, small_tables, as_if_large, plan_of, report
):
    assert "Broadcast" not in plan_of(report(spark, small_tables))


def test_reach_shuffles_attendance_by_member_only_once(spark, small_tables, plan_of):
    expected_shuffles = 2  # One for attendance and one for beneficiaries
    plan = plan_of(reach_by_month(spark, small_tables))
    assert plan.count("hashpartitioning(member_id") == expected_shuffles


@pytest.mark.parametrize(
    "report",
    [reach_by_geography, reach_by_project_agency_type, top_activities_per_district],
)
@pytest.mark.parametrize("large", [False, True])
def test_reach_counts_activities_and_people_in_one_attendance_scan(
    spark, small_tables, request, report, large
):
    if large:
        request.getfixturevalue("as_if_large")
    report_df = report(spark, small_tables)
    report_df.collect()
    final_plan = (
        report_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan parquet [project_uid") == 1


def test_verification_sample_applies_partial_limit_before_shuffle(
    spark, small_tables, plan_of
):
    assert "50, Partial" in plan_of(verification_sample(spark, small_tables))
