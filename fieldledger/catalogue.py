"""Registry of the reports, jobs and streams that the CLI can run by name."""

import inspect
from collections.abc import Callable, Iterable
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame

from fieldledger.errors import SettingsError
from fieldledger.jobs import comparison, exports, incremental, recovery
from fieldledger.plans.activities import contents, edits
from fieldledger.plans.audits import code_list, identity, keys, records
from fieldledger.plans.groups import networks, profiles
from fieldledger.plans.households import farming, land, questionnaire
from fieldledger.plans.models import households, participants
from fieldledger.plans.reach import breakdowns, estimates, over_time
from fieldledger.plans.reports import activities, listing
from fieldledger.streaming import activities as activity_streams
from fieldledger.streaming import attendance as attendance_streams

# String parsers for parameters, keyed by the type of the default value.
_PARAMETER_PARSERS = {str: str, int: int, Fraction: Fraction, date: date.fromisoformat}


def _index_by_name(*functions: Callable) -> dict[str, Callable]:
    return {function.__name__: function for function in functions}


# Functions that take ``(spark, source)``; the CLI exports the result as a dated dataset.
REPORTS: dict[str, Callable[..., DataFrame]] = _index_by_name(
    activities.activity_report,
    listing.beneficiary_report,
    listing.beneficiary_flat_listing,
    comparison.export_day_diff,
    code_list.lookup_duplicate_keys,
    code_list.label_json_audit,
    code_list.codebook_by_language,
    code_list.unmatched_answer_codes,
    code_list.malformed_labels_in_use,
    code_list.listing_fanout_audit,
    keys.uncastable_values,
    keys.member_key_disagreement,
    keys.orphan_links,
    keys.attendance_reconciliation,
    keys.activities_without_reach,
    records.sheet_unsafe_cells,
    records.repeated_record_ids,
    records.activity_name_conflicts,
    identity.same_day_attendance_conflicts,
    identity.duplicate_registration_pairs,
    identity.shared_identifier_clusters,
    breakdowns.reach_by_geography,
    breakdowns.reach_by_project_agency_type,
    breakdowns.reach_by_unique_person,
    breakdowns.top_activities_per_district,
    breakdowns.agency_overlap,
    breakdowns.village_coverage,
    over_time.reach_by_month,
    over_time.reach_trailing_year,
    over_time.participant_retention,
    over_time.beneficiary_participation,
    estimates.approx_reach_rollup,
    estimates.verification_sample,
    profiles.group_composition,
    profiles.group_officer_audit,
    profiles.group_activity_turnout,
    networks.group_networks,
    networks.lead_farmer_hops,
    questionnaire.decoded_answers_long,
    questionnaire.answer_distribution_by_sex,
    land.land_size_whole_units,
    land.land_use_by_group_type,
    land.approx_land_quantiles,
    farming.top_farm_items_by_village,
    farming.farm_item_combinations,
    contents.activity_inputs_from_xml,
    contents.approx_heavy_activities,
    households.main_earning_classifier,
    households.cultivated_land_imputation,
    households.farmer_segments,
    participants.participant_return_prediction,
    participants.sub_activity_recommendations,
)

# Functions that take ``(spark, source, folder)`` and write their own output.
JOBS = _index_by_name(
    exports.activity_report_export,
    exports.beneficiary_report_export,
    exports.beneficiary_shareable_export,
    exports.beneficiary_text_export,
    exports.district_attendance_export,
    exports.attendance_chunk_export,
    exports.officer_contacts_export,
    recovery.resumable_beneficiary_export,
    recovery.restart_drill,
    edits.activity_upsert,
    edits.activity_version_history,
    incremental.activity_report_incremental,
)

# Functions that take ``(spark, source, folder)`` plus ``Pace`` and update a table as files arrive.
STREAMS = _index_by_name(
    attendance_streams.stream_attendance_ingest,
    attendance_streams.stream_activity_counts,
    attendance_streams.stream_daily_attendance,
    attendance_streams.stream_prompt_attendance,
    activity_streams.stream_activity_upsert,
)


def get_description(function: Callable) -> str:
    """Return the summary line of the docstring of ``function``."""
    return inspect.getdoc(function).partition("\n")[0].replace("``", "")


def parameters(function: Callable) -> dict[str, object]:
    """Map each parameter of ``function`` that can be parsed from a string to its default, excluding ``day``."""
    params = inspect.signature(function).parameters.values()
    return {
        p.name: p.default
        for p in params
        if type(p.default) in _PARAMETER_PARSERS and p.name != "day"
    }


def parse_parameters(
    function: Callable, assignments: Iterable[str]
) -> dict[str, object]:
    """Parse assignments such as ``cutoff=2024-07-01`` into keyword arguments for ``function``."""
    defaults, overrides = parameters(function), {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in defaults:
            raise SettingsError(
                f"{function.__name__} has no parameter {name!r}; see the list command"
            )
        try:
            overrides[name] = _PARAMETER_PARSERS[type(defaults[name])](raw_value)
        except (ValueError, ZeroDivisionError):
            raise SettingsError(
                f"{name} needs a value such as {defaults[name]}, not {raw_value!r}"
            ) from None
    return overrides
