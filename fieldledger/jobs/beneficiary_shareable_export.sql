SELECT id, gender_label,
       CASE WHEN years IS NULL THEN 'unknown' WHEN years < 15 THEN 'under_15'
            WHEN years < 35 THEN '15_to_34' ELSE '35_plus' END AS age_band,
       CASE WHEN count(DISTINCT id) OVER (PARTITION BY village_beneficiary, gender_label, age_band) >= 5
            THEN village_beneficiary END AS village,
       CASE WHEN length(nid) > 3 THEN repeat('*', length(nid) - 3) || right(nid, 3)
            ELSE repeat('*', length(nid)) END AS nid_masked,
       CASE WHEN length(b_mobile_number) > 3 THEN repeat('*', length(b_mobile_number) - 3) || right(b_mobile_number, 3)
            ELSE repeat('*', length(b_mobile_number)) END AS mobile_masked
FROM person
