SELECT id, village_beneficiary AS "Village", fathersname AS "Father/Husband Name", nid AS "Nid", gender_label AS "Sex",
       land_size_cultivable AS "Cultivable land", land_size_cultivated AS "Cultivated Land",
       crops_cultivated_last_year AS "Crops status land cultivated in the last year",
       animal_kept_last_year AS "Animals kept in the household during last year",
       fisheries_kept_last_year AS "Fisheries kept in the household during last year",
       b_mobile_number AS mobile
FROM beneficiary
