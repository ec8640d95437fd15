"""The required schema of each relation."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from fieldledger.errors import SchemaMismatchError

_LONG = LongType()
_TEXT = StringType()
_DATE = DateType()
_TIME = TimestampNTZType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_ACTIVITY = _build_schema(
    id=_LONG,
    uuid=_TEXT,
    project_id=_LONG,
    project_name=_TEXT,
    agency_id=_LONG,
    agency_name=_TEXT,
    broad_activity_id=_LONG,
    broad_activity_name=_TEXT,
    sub_activity_id=_LONG,
    sub_activity_name=_TEXT,
    sub_activity_name_id=_LONG,
    sub_activity_type_name=_TEXT,
    location_id=_LONG,
    location_name=_TEXT,
    division_id=_LONG,
    division_name=_TEXT,
    district_id=_LONG,
    district_name=_TEXT,
    upazila_id=_LONG,
    upazila_name=_TEXT,
    event_start_date=_DATE,
    demonstration_date=_DATE,
    input_distributation_date=_DATE,
    publication_start_date=_DATE,
    monitor_visit_date=_DATE,
    field_trial_date=_DATE,
    group_date=_DATE,
    tag_name=_TEXT,
    user_id=_LONG,
    created_at=_TIME,
    updated_at=_TIME,
    deleted_at=_TIME,
    demo_type=_TEXT,
    xml=_TEXT,
    monitor_end_date=_DATE,
)

SCHEMAS = {
    "beneficiary": _build_schema(
        id=_LONG,
        village_beneficiary=_TEXT,
        b_first_name=_TEXT,
        b_last_name=_TEXT,
        b_middle_name=_TEXT,
        fathersname=_TEXT,
        nid=_TEXT,
        gender_label=_TEXT,
        age=_TEXT,
        house_hold_gender=_TEXT,
        ethnicity=_TEXT,
        group_type_id=_TEXT,
        education_id=_TEXT,
        marital_status_id=_TEXT,
        land_unit_id=_TEXT,
        forestry_kept_last_year_id=_TEXT,
        house_hold_access_to_water_infrastructure_id=_TEXT,
        is_beneficiary_lead_farmer_id=_TEXT,
        any_training_on_agriculture_id=_TEXT,
        agriculture_main_earning_source_id=_TEXT,
        land_size_cultivable=DoubleType(),
        land_size_cultivated=DoubleType(),
        crops_cultivated_last_year=_TEXT,
        animal_kept_last_year=_TEXT,
        fisheries_kept_last_year=_TEXT,
        b_mobile_number=_TEXT,
    ),
    "group_register": _build_schema(id=_LONG, group_name=_TEXT),
    "groups_members": _build_schema(
        group_uid=_TEXT,
        member_uid=_TEXT,
        member_id=_LONG,
        is_president=BooleanType(),
        is_cashier=BooleanType(),
        is_secretary=BooleanType(),
    ),
    "xform_extracted": _build_schema(
        xform_id=IntegerType(), field_name=_TEXT, value_text=_TEXT, value_label=_TEXT
    ),
    "project_activity": _ACTIVITY,
    "project_members": _build_schema(
        project_uid=_TEXT, member_uid=_TEXT, created_at=_TIME
    ),
    "project_activity_edits": StructType(
        [StructField("edit_id", _LONG), *_ACTIVITY.fields]
    ),
}

ACTIVITY_COLUMNS = tuple(_ACTIVITY.names)

# Inputs of the two daily reports: every relation except the activity change feed.
REPORT_RELATIONS = tuple(name for name in SCHEMAS if name != "project_activity_edits")


def validate_schema(relation: str, actual_schema: StructType) -> None:
    """Raise ``SchemaMismatchError`` listing any missing columns and type mismatches. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in SCHEMAS[relation]:
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != field.dataType:
            actual = actual_types[field.name].simpleString()
            expected = field.dataType.simpleString()
            errors.append(f"{field.name} is {actual}, not {expected}")
    if errors:
        raise SchemaMismatchError(f"{relation}: {'; '.join(errors)}")
