"""Constants for the programme's forms and calendar that the reports depend on."""

from datetime import date

# Id of the registration form that every beneficiary completes.
HOUSEHOLD_FORM = 528

# Maps each coded beneficiary column to its question path. Spelling must match the form exactly.
CODED_QUESTIONS = {
    "group_type_id": "m_info/farmer_group",
    "education_id": "m_info/b_info/education",
    "marital_status_id": "m_info/b_info/marital_status",
    "ethnicity": "m_info/b_info/ethnicity",
    "house_hold_gender": "m_info/b_info/hh_gender",
    "land_unit_id": "m_info/l_size/land_unit",
    "forestry_kept_last_year_id": "m_info/forestry",
    "house_hold_access_to_water_infrastructure_id": "m_info/water_infrastructure",
    "is_beneficiary_lead_farmer_id": "m_info/b_lead_farmer",
    "any_training_on_agriculture_id": "m_info/receive_training",
    "agriculture_main_earning_source_id": "m_info/main_earning_source_agriclture",
}

# Answer codes with a fixed meaning, and the youth age range (inclusive).
YES, NO = "1", "2"
MAJORITY_ETHNICITY = "1"
YOUTH_AGES = (15, 34)

DEFAULT_LANGUAGE = "English"

# Multiple-choice answer columns, keyed by the prefix used for their items in reports.
FARM_LISTS = {
    "crop": "crops_cultivated_last_year",
    "animal": "animal_kept_last_year",
    "fish": "fisheries_kept_last_year",
}

# An activity's date is the first non-null value among these columns.
START_DATE_COLUMNS = (
    "event_start_date",
    "demonstration_date",
    "input_distributation_date",
    "publication_start_date",
    "monitor_visit_date",
    "field_trial_date",
    "group_date",
)

# The last day of the reporting year, and the cutoff date for closing that year.
YEAR_END = date(2024, 12, 31)
CLOSING_DATE = date(2025, 1, 15)
