"""Tests for analyses with no plain SQL equivalent, checked against brute-force results or error bounds."""

import re
from collections import Counter, defaultdict
from xml.etree import ElementTree

import pytest

from fieldledger.plans.activities.contents import activity_inputs_from_xml
from fieldledger.plans.audits.identity import shared_identifier_clusters
from fieldledger.plans.groups.networks import group_networks, lead_farmer_hops
from fieldledger.plans.households.land import PERCENTILES, approx_land_quantiles
from fieldledger.plans.links import reached
from fieldledger.plans.reach.estimates import approx_reach_rollup
from fieldledger.plans.reach.over_time import select_activities_with_period
from fieldledger.programme import CLOSING_DATE
from fieldledger.sinks.datasets import format_dated_name, open_dataset
from fieldledger.sources import FrameSource, open_source
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.tables import read_rows


@pytest.fixture(params=["small_tables", "awkward_tables", "empty_tables"])
def folder(request) -> str:
    if request.param == "awkward_tables":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def ids(folder: str, relation: str) -> set[int]:
    return {row["id"] for row in read_rows(folder, relation)}


def group_members(folder: str) -> set[tuple[int, int]]:
    group_ids, beneficiary_ids = (
        set(map(str, ids(folder, relation)))
        for relation in ("group_register", "beneficiary")
    )
    memberships = {
        (row["group_uid"], row["member_uid"])
        for row in read_rows(folder, "groups_members")
    }
    return {
        (int(group), int(member))
        for group, member in memberships
        if group in group_ids and member in beneficiary_ids
    }


def test_identifier_clusters(spark, folder):
    identifiers = [
        (row["id"], column, re.sub("[^0-9]", "", row[column] or ""))
        for row in read_rows(folder, "beneficiary")
        for column in ("nid", "b_mobile_number")
    ]
    valid_identifiers = [
        (person, (column, digits))
        for person, column, digits in identifiers
        if len(digits) >= 10 and int(digits)
    ]
    adjacency = brute_force.build_adjacency(valid_identifiers)
    clusters = {
        person: brute_force.distances_from(person, adjacency)
        for person in ids(folder, "beneficiary")
    }
    expected = [
        (person, min(cluster), len(cluster)) for person, cluster in clusters.items()
    ]
    assert_same_rows(shared_identifier_clusters(spark, folder), expected)


def test_group_networks(spark, folder):
    memberships = group_members(folder)
    adjacency = brute_force.build_adjacency(memberships)
    networks = {
        group: brute_force.distances_from(group, adjacency)
        for group in ids(folder, "group_register")
    }
    expected = [
        (
            group,
            min(network),
            len(network),
            len(
                {
                    member
                    for member_group, member in memberships
                    if member_group in network
                }
            ),
        )
        for group, network in networks.items()
    ]
    assert_same_rows(group_networks(spark, folder), expected)


def test_lead_farmer_hops(spark, folder):
    lead_ids = {
        row["id"]
        for row in read_rows(folder, "beneficiary")
        if row["is_beneficiary_lead_farmer_id"] == "1"
    }
    adjacency = brute_force.build_adjacency(
        (member, group) for group, member in group_members(folder)
    )
    nearest_leads = brute_force.find_nearest_origins(lead_ids, adjacency)
    expected = [
        (person, *nearest_leads.get(person, (None, None)))
        for person in ids(folder, "beneficiary")
    ]
    assert_same_rows(lead_farmer_hops(spark, folder), expected)


def test_aggregates_farm_inputs_and_quarantines_malformed_xml(spark, folder, out):
    items_by_key = defaultdict(list)
    malformed_forms = []
    forms = {
        (row["id"], row["district_id"], row["xml"])
        for row in read_rows(folder, "project_activity")
    }
    for activity, district, form in forms:
        try:
            items = (
                []
                if form is None
                else ElementTree.fromstring(form).findall("inputs/item[@name]")
            )
        except ElementTree.ParseError:
            malformed_forms.append((activity, district, form))
            continue
        for item in items:
            quantity = (
                int(item.get("qty"))
                if re.fullmatch("[0-9]{1,9}", item.get("qty", ""))
                else None
            )
            items_by_key[district, item.get("name")].append((activity, quantity))
    expected = [
        (
            *key,
            sum(n or 0 for _, n in items),
            sum(n is None for _, n in items),
            len(dict(items)),
        )
        for key, items in items_by_key.items()
    ]
    assert_same_rows(activity_inputs_from_xml(spark, folder, out), expected)
    assert_same_rows(
        open_dataset(
            spark, out, format_dated_name("Broken_forms", CLOSING_DATE)
        ).read(),
        malformed_forms,
    )


def test_land_percentiles_are_within_rank_error_bound(spark, folder):
    sizes = defaultdict(list)
    for row in read_rows(folder, "beneficiary"):
        if row["land_size_cultivable"] is not None and 0 <= row[
            "land_size_cultivable"
        ] < float("inf"):
            sizes[row["land_unit_id"]].append(row["land_size_cultivable"])
    estimates = approx_land_quantiles(spark, folder).collect()
    assert Counter(row[:2] for row in estimates) == Counter(
        (unit, pct) for unit in sizes for pct in PERCENTILES
    )
    for unit, pct, count, estimate in estimates:
        assert count == len(sizes[unit]) and estimate in sizes[unit]
        assert 100 * sum(size < estimate for size in sizes[unit]) <= (pct + 0.5) * count
        assert (
            100 * sum(size <= estimate for size in sizes[unit]) >= (pct - 0.5) * count
        )


@pytest.mark.parametrize("name", ["medium_tables", "awkward_tables", "empty_tables"])
def test_reach_estimates_are_close_to_exact_counts(spark, request, name):
    source = open_source(spark, request.getfixturevalue(name))
    members_by_key = defaultdict(set)
    for member, district, month in reached(
        source, select_activities_with_period(source, "month", "district_id")
    ).collect():
        rollup_keys = [
            ("district_year", district, month.year),
            ("district", district, None),
            ("year", None, month.year),
        ]
        for key in [*rollup_keys, ("all", None, None)]:
            members_by_key[key].add(member)
    estimates = {
        row[:3]: row.members_estimate
        for row in approx_reach_rollup(spark, source).collect()
    }
    assert estimates.keys() == members_by_key.keys()
    assert all(
        abs(estimates[key] - len(members)) <= max(2, 0.05 * len(members))
        for key, members in members_by_key.items()
    )


def test_reach_estimates_ignore_duplicates_and_row_order(spark, medium_tables):
    source = open_source(spark, medium_tables)
    members_df = source.table("project_members")
    duplicated_source = FrameSource(
        spark, {"project_members": members_df.union(members_df).repartition(5)}, source
    )
    assert_same_rows(
        approx_reach_rollup(spark, duplicated_source),
        approx_reach_rollup(spark, source),
    )
