-- Per rate: over patients with two rates or more, the count and the type-2 median and quartiles of each
-- patient's sample SD.  Type 2: with j = n p, the mean of the j-th and (j+1)-th smallest values when j is
-- whole, else the ceil(j)-th.
WITH sds AS (
    SELECT 'delta_hba' AS measure, CASE WHEN count(delta_hba) >= 2 THEN stddev_samp(delta_hba) END AS sd
    FROM (@@_visit_series@@) v GROUP BY patient_id
    UNION ALL
    SELECT 'delta_hba_gdl' AS measure,
           CASE WHEN count(delta_hba_gdl) >= 2 THEN stddev_samp(delta_hba_gdl) END AS sd
    FROM (@@_visit_series@@) w GROUP BY patient_id
), ranked AS (
    SELECT measure, sd, row_number() OVER (PARTITION BY measure ORDER BY sd) AS r,
           count(*) OVER (PARTITION BY measure) AS n
    FROM sds WHERE sd IS NOT NULL
), picks AS (
    SELECT measure, sd, r, n, p.name,
           CASE WHEN n * p.p = floor(n * p.p) THEN greatest(CAST(n * p.p AS BIGINT), 1)
                ELSE CAST(ceil(n * p.p) AS BIGINT) END AS lo,
           CASE WHEN n * p.p = floor(n * p.p) THEN least(CAST(n * p.p AS BIGINT) + 1, n)
                ELSE CAST(ceil(n * p.p) AS BIGINT) END AS hi
    FROM ranked CROSS JOIN (VALUES ('median', 0.5), ('p25', 0.25), ('p75', 0.75)) AS p(name, p)
)
SELECT measure, max(n) AS n_patients,
       (max(CASE WHEN name = 'median' AND r = lo THEN sd END)
        + max(CASE WHEN name = 'median' AND r = hi THEN sd END)) / 2 AS median,
       (max(CASE WHEN name = 'p25' AND r = lo THEN sd END)
        + max(CASE WHEN name = 'p25' AND r = hi THEN sd END)) / 2 AS p25,
       (max(CASE WHEN name = 'p75' AND r = lo THEN sd END)
        + max(CASE WHEN name = 'p75' AND r = hi THEN sd END)) / 2 AS p75
FROM picks
GROUP BY measure
