WITH
-- Every uid and age that is a 64-bit integer, with its value.
readable AS (
    SELECT raw, TRY_CAST(regexp_extract(raw, '[+-]?[0-9]+') AS BIGINT) AS number
    FROM (
        SELECT project_uid AS raw FROM project_members
        UNION SELECT member_uid FROM project_members
        UNION SELECT group_uid FROM groups_members
        UNION SELECT member_uid FROM groups_members
        UNION SELECT age FROM beneficiary
    )
    WHERE regexp_full_match(raw, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*') AND number IS NOT NULL
),
-- Attendance rows with their uids read as numbers.
listed AS (
    SELECT m.*, a.number AS activity_id, p.number AS member_id
    FROM project_members m
    LEFT JOIN readable a ON a.raw = m.project_uid
    LEFT JOIN readable p ON p.raw = m.member_uid
),
-- Beneficiary rows with what the reports derive from them.
person AS (
    SELECT b.*,
           r.number AS years,
           concat(b_first_name, ' ', b_last_name, ' ', b_middle_name) AS full_name,
           nullif(lower(trim(village_beneficiary, ' ')), '') AS village,
           gender_label = 'Male' AS is_male,
           gender_label = 'Female' AS is_female,
           r.number BETWEEN 15 AND 34 AS is_youth,
           lower(house_hold_gender) = 'female' AS is_women_headed,
           ethnicity <> '1' AS is_ethnic
    FROM beneficiary b
    LEFT JOIN readable r ON r.raw = b.age
),
-- A registered person at an existing activity, once for each row of that activity.
attends AS (
    SELECT l.activity_id, l.member_id, a.* EXCLUDE (id, "xml"),
           coalesce(event_start_date, demonstration_date, input_distributation_date, publication_start_date,
                    monitor_visit_date, field_trial_date, group_date) AS activity_date
    FROM (SELECT DISTINCT activity_id, member_id FROM listed WHERE member_id IN (SELECT id FROM beneficiary)) l
    JOIN project_activity a ON a.id = l.activity_id
),
-- Membership rows that name an existing group and person as exact text.
belongs AS (
    SELECT g.id AS group_id, b.id AS member_id, is_president, is_cashier, is_secretary
    FROM groups_members m
    JOIN (SELECT DISTINCT id FROM group_register) g ON CAST(g.id AS VARCHAR) = m.group_uid
    JOIN (SELECT DISTINCT id FROM beneficiary) b ON CAST(b.id AS VARCHAR) = m.member_uid
),
-- Each membership row with each row of its group.
roster AS (
    SELECT m.*, g.group_name FROM groups_members m JOIN group_register g ON CAST(g.id AS VARCHAR) = m.group_uid
),
-- The six member counts of every activity id that attendance lists.
counts AS (
    SELECT activity_id,
           count(DISTINCT p.id) AS total_members,
           count(DISTINCT p.id) FILTER (is_male) AS male_members,
           count(DISTINCT p.id) FILTER (is_female) AS female_members,
           count(DISTINCT p.id) FILTER (is_youth) AS youth_members,
           count(DISTINCT p.id) FILTER (is_women_headed) AS women_headed_households,
           count(DISTINCT p.id) FILTER (is_ethnic) AS ethnic_members
    FROM listed l
    LEFT JOIN person p ON p.id = l.member_id
    GROUP BY activity_id
),
-- The activity report.
reported AS (
    SELECT DISTINCT a.*, c.* EXCLUDE (activity_id) FROM project_activity a JOIN counts c ON c.activity_id = a.id
),
-- Each coded beneficiary column and the path of its question on the registration form.
question (column_name, field_name) AS (
    VALUES ('group_type_id', 'm_info/farmer_group'),
           ('education_id', 'm_info/b_info/education'),
           ('marital_status_id', 'm_info/b_info/marital_status'),
           ('ethnicity', 'm_info/b_info/ethnicity'),
           ('house_hold_gender', 'm_info/b_info/hh_gender'),
           ('land_unit_id', 'm_info/l_size/land_unit'),
           ('forestry_kept_last_year_id', 'm_info/forestry'),
           ('house_hold_access_to_water_infrastructure_id', 'm_info/water_infrastructure'),
           ('is_beneficiary_lead_farmer_id', 'm_info/b_lead_farmer'),
           ('any_training_on_agriculture_id', 'm_info/receive_training'),
           ('agriculture_main_earning_source_id', 'm_info/main_earning_source_agriclture')
),
-- The distinct label texts. DuckDB accepts trailing commas and non-finite numbers, which JSON does not.
document AS (
    SELECT value_label,
           json_valid(value_label) AND NOT regexp_matches(
               regexp_replace(value_label, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
           ) AS well_formed,
           well_formed AND regexp_matches(value_label, '^\s*\{') AS is_object
    FROM (SELECT DISTINCT value_label FROM xform_extracted WHERE value_label IS NOT NULL)
),
-- Their top-level members; of several with one name, the last.
label_member AS (
    SELECT value_label, e.key AS language_name, e.type = 'VARCHAR' AS is_text,
           CASE WHEN e.type <> 'NULL' THEN e.value ->> '$' END AS label_text
    FROM document, json_each(CASE WHEN is_object THEN value_label ELSE '{}' END) e
    QUALIFY row_number() OVER (PARTITION BY value_label, e.key ORDER BY e.id DESC) = 1
),
-- The code-list rows of the coded columns, with their English label.
entry AS (
    SELECT q.column_name, x.value_text AS code, x.value_label, m.label_text
    FROM xform_extracted x
    JOIN question q USING (field_name)
    LEFT JOIN label_member m ON m.value_label = x.value_label AND m.language_name = 'English'
    WHERE x.xform_id = 528
),
-- One row per beneficiary row and coded column.
answer AS (
    SELECT b.id, b.gender_label, q.column_name, b.record ->> q.column_name AS code
    FROM (
        SELECT id, gender_label, to_json(struct_pack(*COLUMNS('_id$|ethnicity|hold_gender'))) AS record FROM beneficiary
    ) b, question q
),
-- Beneficiary rows with the label of each coded column, once per combination of matching entries.
labelled AS (
    SELECT p.*,
           kind.label_text AS group_type_id_label,
           school.label_text AS education_id_label,
           marriage.label_text AS marital_status_id_label,
           people.label_text AS ethnicity_label,
           head.label_text AS house_hold_gender_label,
           unit.label_text AS land_unit_id_label,
           trees.label_text AS forestry_kept_last_year_id_label,
           water.label_text AS house_hold_access_to_water_infrastructure_id_label,
           leads.label_text AS is_beneficiary_lead_farmer_id_label,
           trained.label_text AS any_training_on_agriculture_id_label,
           income.label_text AS agriculture_main_earning_source_id_label
    FROM person p
    LEFT JOIN (FROM entry WHERE column_name = 'group_type_id') kind ON kind.code = group_type_id
    LEFT JOIN (FROM entry WHERE column_name = 'education_id') school ON school.code = education_id
    LEFT JOIN (FROM entry WHERE column_name = 'marital_status_id') marriage ON marriage.code = marital_status_id
    LEFT JOIN (FROM entry WHERE column_name = 'ethnicity') people ON people.code = ethnicity
    LEFT JOIN (FROM entry WHERE column_name = 'house_hold_gender') head ON head.code = house_hold_gender
    LEFT JOIN (FROM entry WHERE column_name = 'land_unit_id') unit ON unit.code = land_unit_id
    LEFT JOIN (FROM entry WHERE column_name = 'forestry_kept_last_year_id') trees
        ON trees.code = forestry_kept_last_year_id
    LEFT JOIN (FROM entry WHERE column_name = 'house_hold_access_to_water_infrastructure_id') water
        ON water.code = house_hold_access_to_water_infrastructure_id
    LEFT JOIN (FROM entry WHERE column_name = 'is_beneficiary_lead_farmer_id') leads
        ON leads.code = is_beneficiary_lead_farmer_id
    LEFT JOIN (FROM entry WHERE column_name = 'any_training_on_agriculture_id') trained
        ON trained.code = any_training_on_agriculture_id
    LEFT JOIN (FROM entry WHERE column_name = 'agriculture_main_earning_source_id') income
        ON income.code = agriculture_main_earning_source_id
),
-- The beneficiary listing, under the headings that its recipients know.
listing AS (
    SELECT id,
           village_beneficiary AS "Village",
           group_type_id_label AS "Group type",
           full_name AS "Name",
           fathersname AS "Father/Husband Name",
           nid AS "Nid",
           gender_label AS "Sex",
           education_id_label AS "Education label",
           marital_status_id_label AS "Marital status",
           ethnicity_label AS "Ethnicity",
           group_name AS "Group name",
           land_size_cultivable AS "Cultivable land",
           land_size_cultivated AS "Cultivated Land",
           crops_cultivated_last_year AS "Crops status land cultivated in the last year",
           animal_kept_last_year AS "Animals kept in the household during last year",
           fisheries_kept_last_year AS "Fisheries kept in the household during last year",
           forestry_kept_last_year_id_label
               AS "Forestry water Farmer kept in the infrastructure in the household group during last year",
           house_hold_access_to_water_infrastructure_id_label AS "Water Farmer kept in the infrastructure",
           is_beneficiary_lead_farmer_id_label AS "Lead Farmer",
           any_training_on_agriculture_id_label AS "Training on Agriculture",
           agriculture_main_earning_source_id_label AS "Agriculture as main earning source",
           member_id AS "Bid",
           b_mobile_number AS mobile
    FROM labelled
    LEFT JOIN roster ON member_uid = CAST(id AS VARCHAR)
),
-- The newest edit of each activity id.
newest_edit AS (
    SELECT * FROM project_activity_edits
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, edit_id DESC) = 1
),
-- The activities after all edits.
edited AS (
    WITH winner AS (
        SELECT e.* EXCLUDE (edit_id) FROM newest_edit e
        WHERE NOT EXISTS (FROM project_activity a WHERE a.id = e.id AND a.updated_at > e.updated_at)
    )
    SELECT * FROM project_activity WHERE id NOT IN (SELECT id FROM winner)
    UNION ALL SELECT * FROM winner
),
-- Each item that a beneficiary row names.
kept AS (
    SELECT id, village, list_name, list_name || ':' || word AS item
    FROM (
        SELECT id, village, 'crop' AS list_name, unnest(string_split(lower(crops_cultivated_last_year), ' ')) AS word
        FROM person
        UNION ALL SELECT id, village, 'animal', unnest(string_split(lower(animal_kept_last_year), ' ')) FROM person
        UNION ALL SELECT id, village, 'fish', unnest(string_split(lower(fisheries_kept_last_year), ' ')) FROM person
    )
    WHERE word <> ''
)
