SELECT group_type_id, land_unit_id, count(*) AS holdings,
       sum(land_size_cultivable) AS cultivable_total,
       sum(land_size_cultivated) AS cultivated_total,
       cultivated_total / nullif(cultivable_total, 0) AS use_ratio,
       median(land_size_cultivable) AS median_cultivable,
       count(*) FILTER (land_size_cultivated > land_size_cultivable) AS over_cultivated
FROM (SELECT DISTINCT * FROM beneficiary)
WHERE isfinite(land_size_cultivable) AND land_size_cultivable >= 0
    AND isfinite(land_size_cultivated) AND land_size_cultivated >= 0
GROUP BY 1, 2
