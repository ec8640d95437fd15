SELECT land_unit_id, TRY_CAST(land_size_cultivable AS BIGINT) AS whole_units,
       count(*) AS row_count, count(DISTINCT id) AS beneficiaries
FROM beneficiary
GROUP BY ALL
