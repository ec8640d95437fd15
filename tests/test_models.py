"""Tests for model accuracy on the holdout set and model behaviour on edge-case or missing data."""

import math
import re
import statistics
from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.ml.feature import HashingTF
from pyspark.sql import functions as F

from fieldledger.functions.integers import to_integer
from fieldledger.plans.models.households import (
    cultivated_land_imputation,
    farmer_segments,
    main_earning_classifier,
)
from fieldledger.plans.models.learning import NUM_HASHED_FEATURES
from fieldledger.plans.models.participants import (
    participant_return_prediction,
    sub_activity_recommendations,
)
from fieldledger.programme import FARM_LISTS
from fieldledger.sources import FrameSource, open_source
from tests.tables import read_rows

EARNING_SOURCE_COLUMN = "agriculture_main_earning_source_id"


@pytest.fixture(params=["medium_tables", "awkward_tables", "empty_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def area_under_curve(outcomes: list[tuple[bool | None, float]]) -> float:
    positives, negatives = (
        np.array([score for actual, score in outcomes if actual is label])
        for label in (True, False)
    )
    return float(np.mean(np.sign(positives[:, None] - negatives) + 1) / 2)


def read_consistent_records(folder: str) -> dict[int, dict]:
    variants = defaultdict(dict)
    for row in read_rows(folder, "beneficiary"):
        variants[row["id"]][repr(row)] = row
    return {
        person_id: next(iter(rows.values()))
        for person_id, rows in variants.items()
        if len(rows) == 1
    }


def listings(folder: str) -> list[tuple[int | None, int, datetime]]:
    """Return (activity ID, member ID, timestamp) for each timestamped attendance row of a registered member."""

    def parse_uid(uid: str | None) -> int | None:
        return (
            int(uid) if re.fullmatch(r"\s*[+-]?\d+\s*", uid or "", re.ASCII) else None
        )

    beneficiary_ids = {row["id"] for row in read_rows(folder, "beneficiary")}
    attendance = read_rows(folder, "project_members")
    rows = [
        (parse_uid(row["project_uid"]), parse_uid(row["member_uid"]), row["created_at"])
        for row in attendance
    ]
    return [
        (activity, member, time)
        for activity, member, time in rows
        if member in beneficiary_ids and time
    ]


def test_main_earning_classifier(spark, folder, medium_tables):
    labels = {
        person_id: {"1": True, "2": False}.get(row[EARNING_SOURCE_COLUMN])
        for person_id, row in read_consistent_records(folder).items()
    }
    predictions = main_earning_classifier(spark, folder).collect()
    expected = [
        (person_id, label)
        for person_id, label in labels.items()
        if label is None or person_id % 5 == 0
    ]
    assert sorted(row[:2] for row in predictions) == sorted(expected)
    assert all(0 <= row.probability <= 1 for row in predictions)
    if folder == medium_tables:
        assert area_under_curve([row[1:] for row in predictions]) >= 0.75


def test_cultivated_land_imputation(spark, folder, medium_tables):
    sizes = {
        person_id: row["land_size_cultivated"]
        for person_id, row in read_consistent_records(folder).items()
    }
    valid_sizes = {
        person_id: size
        for person_id, size in sizes.items()
        if size is not None and 0 <= size < math.inf
    }
    train_sizes = {
        person_id: size for person_id, size in valid_sizes.items() if person_id % 5
    }
    predictions = cultivated_land_imputation(spark, folder).collect()
    assert sorted(row[:2] for row in predictions) == sorted(
        (n, valid_sizes.get(n)) for n in sizes if n not in train_sizes
    )
    assert all(0 <= row.estimate < math.inf for row in predictions)
    if folder == medium_tables:
        holdout = [row for row in predictions if row.actual is not None]
        baseline = statistics.median(train_sizes.values())
        median_abs_error = statistics.median(
            abs(row.actual - row.estimate) for row in holdout
        )
        assert median_abs_error <= 0.5 * statistics.median(
            abs(row.actual - baseline) for row in holdout
        )


@pytest.mark.parametrize(
    "model, column, value",
    [
        (main_earning_classifier, EARNING_SOURCE_COLUMN, "2"),
        (cultivated_land_imputation, "land_size_cultivated", 5.0),
    ],
)
def test_holdout_labels_do_not_affect_predictions(
    spark, small_tables, model, column, value
):
    beneficiaries_df = open_source(spark, small_tables).table("beneficiary")
    altered_df = beneficiaries_df.withColumn(
        column, F.when(F.col("id") % 5 == 0, value).otherwise(F.col(column))
    )
    before = dict(model(spark, small_tables).drop("actual").collect())
    after = dict(
        model(spark, FrameSource(spark, {"beneficiary": altered_df}))
        .drop("actual")
        .collect()
    )
    assert {person_id: after[person_id] for person_id in before} == pytest.approx(
        before, abs=1e-9
    )


def test_models_predict_defaults_without_training_data(spark, tables):
    source = tables(
        beneficiary=[{"id": 5}],
        project_members=[{"member_uid": "5", "created_at": datetime(2024, 1, 1)}],
    )
    assert main_earning_classifier(spark, source).collect() == [(5, None, 0.5)]
    assert cultivated_land_imputation(spark, source).collect() == [(5, None, 0.0)]
    assert participant_return_prediction(spark, source).collect() == [(5, False, 0.5)]


def test_models_train_on_single_household(spark, tables):
    train_row = {
        "id": 1,
        EARNING_SOURCE_COLUMN: "1",
        "land_size_cultivable": 4.0,
        "land_size_cultivated": 2.0,
    }
    source = tables(beneficiary=[train_row, {"id": 5, "land_size_cultivable": 10.0}])
    assert main_earning_classifier(spark, source).first().probability > 0.5
    assert cultivated_land_imputation(spark, source).collect() == [(5, None, 5.0)]


def test_participant_return_prediction(spark, folder, medium_tables):
    cutoff = datetime(2024, 7, 1)
    attendance = listings(folder)
    holdout_ids = {
        member for _, member, time in attendance if time < cutoff and member % 5 == 0
    }
    returned_ids = {
        member
        for _, member, time in attendance
        if cutoff <= time < datetime(2025, 1, 1)
    }
    predictions = participant_return_prediction(spark, folder).collect()
    assert sorted(row[:2] for row in predictions) == sorted(
        (member, member in returned_ids) for member in holdout_ids
    )
    assert all(0 <= row.probability <= 1 for row in predictions)
    if folder == medium_tables:
        assert area_under_curve([row[1:] for row in predictions]) >= 0.68


def test_holdout_attendance_after_cutoff_does_not_leak_into_predictions(
    spark, medium_tables
):
    source = open_source(spark, medium_tables)
    is_future_holdout = (to_integer(F.col("member_uid")) % 5 == 0) & (
        F.col("created_at").cast("date") >= date(2024, 7, 1)
    )
    filtered_df = source.table("project_members").filter(
        ~is_future_holdout.eqNullSafe(True)
    )
    filtered_source = FrameSource(spark, {"project_members": filtered_df}, source)
    before, after = (
        sorted(participant_return_prediction(spark, src).collect())
        for src in (source, filtered_source)
    )
    assert any(row.returned for row in before) and not any(
        row.returned for row in after
    )
    assert [row.probability for row in after] == pytest.approx(
        [row.probability for row in before]
    )


def test_segments_distinguish_items_with_colliding_hashes(spark, tables):
    hashing_tf = HashingTF(numFeatures=NUM_HASHED_FEATURES)
    names_by_hash = defaultdict(list)
    for name in (f"item{n}" for n in range(200)):
        names_by_hash[hashing_tf.indexOf(f"crop:{name}")].append(name)
    crop_a, crop_b, *_ = max(names_by_hash.values(), key=len)
    source = tables(
        beneficiary=[
            {"id": 1, FARM_LISTS["crop"]: crop_a},
            {"id": 2, FARM_LISTS["crop"]: crop_b},
        ]
    )
    assert len({row.segment for row in farmer_segments(spark, source).collect()}) == 2


def test_farmer_segments(spark, folder, medium_tables):
    baskets = defaultdict(set)
    for row in read_rows(folder, "beneficiary"):
        for category, column in FARM_LISTS.items():
            baskets[row["id"]] |= {
                (category, token)
                for token in (row[column] or "").lower().split(" ")
                if token
            }
    assignments = farmer_segments(spark, folder).collect()
    assert sorted(row[:2] for row in assignments) == sorted(
        (n, len(items)) for n, items in baskets.items() if items
    )
    assert {row.segment for row in assignments} <= set(range(8))
    basket_segments = {(frozenset(baskets[row.id]), row.segment) for row in assignments}
    assert len(basket_segments) == len(dict(basket_segments))

    items = list(set().union(*baskets.values()))
    vectors = np.array(
        [[item in baskets[row.id] for item in items] for row in assignments],
        dtype=float,
    )
    segments = np.array([row.segment for row in assignments])
    distances = np.array([row.distance for row in assignments])
    for segment in set(segments):
        members = vectors[segments == segment]
        assert distances[segments == segment] == pytest.approx(
            ((members - members.mean(0)) ** 2).sum(1)
        )
    if folder == medium_tables:
        assert distances.sum() <= 0.75 * ((vectors - vectors.mean(0)) ** 2).sum()


def test_distinct_baskets_get_own_segment_when_fewer_than_k(spark, tables):
    crops = ["rice", "rice", "jute", "rice jute"]
    source = tables(
        beneficiary=[
            {"id": n, FARM_LISTS["crop"]: basket} for n, basket in enumerate(crops)
        ]
    )
    assignments = farmer_segments(spark, source).collect()
    assert (
        len({row.segment for row in assignments}) == 3
        and [row.distance for row in assignments] == [0.0] * 4
    )


def test_sub_activity_recommendations(spark, folder, medium_tables):
    sub_activities = defaultdict(set)
    past_items = defaultdict(set)
    future_items = defaultdict(set)
    for row in read_rows(folder, "project_activity"):
        sub_activities[row["id"]] |= {row["sub_activity_id"]} - {None}
    for activity, member, time in listings(folder):
        for item in sub_activities[activity]:
            (past_items if time < datetime(2024, 1, 1) else future_items)[member].add(
                item
            )
    participant_counts = Counter(
        item for history in past_items.values() for item in history
    )
    popular_items = sorted(
        participant_counts, key=lambda item: (-participant_counts[item], item)
    )

    recommendations = defaultdict(list)
    for row in sorted(sub_activity_recommendations(spark, folder).collect()):
        recommendations[row.beneficiary_id].append(row)
    assert recommendations.keys() <= past_items.keys()
    hits = baseline_hits = 0
    for member, history in past_items.items():
        rows, candidates = recommendations[member], [
            item for item in popular_items if item not in history
        ]
        recommended_items = {row.sub_activity_id for row in rows}
        assert recommended_items <= set(candidates) and len(recommended_items) == min(
            5, len(candidates)
        )
        assert [row.rank_no for row in rows] == list(
            range(1, len(recommended_items) + 1)
        )
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        hits += len(future_items[member] & recommended_items)
        baseline_hits += len(future_items[member] & set(candidates[:5]))
    if folder == medium_tables:
        assert hits >= 1.15 * baseline_hits


def test_recommendations_include_sub_activities_without_cooccurrence(spark, tables):
    source = tables(
        beneficiary=[{"id": n} for n in range(3)],
        project_activity=[{"id": n, "sub_activity_id": n} for n in range(3)],
        project_members=[
            {
                "project_uid": str(n),
                "member_uid": str(n),
                "created_at": datetime(2023, 1, 1),
            }
            for n in range(3)
        ],
    )
    recommendations_df = sub_activity_recommendations(spark, source).filter(
        "beneficiary_id = 1"
    )
    assert sorted(recommendations_df.collect()) == [(1, 1, 0, 1 / 3), (1, 2, 2, 1 / 3)]
