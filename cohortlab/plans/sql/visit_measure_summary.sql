-- Per visit measure: non-null count, missing count, mean, sample SD (two values or more), type-2 median
-- and quartiles, minimum and maximum.  Type 2: with j = n p, the mean of the j-th and (j+1)-th smallest
-- values when j is whole, else the ceil(j)-th.
WITH v AS (
    SELECT CAST(pre_a_percent AS DOUBLE) AS pre_a_percent, CAST(post_a_percent AS DOUBLE) AS post_a_percent,
           CAST(delta_hba AS DOUBLE) AS delta_hba, CAST(gap_days AS DOUBLE) AS gap_days,
           CAST(goal_target_post_rce_hct_percent AS DOUBLE) AS goal_target_post_rce_hct_percent,
           CAST(post_rce_hct_percent AS DOUBLE) AS post_rce_hct_percent
    FROM (@@_visit_series@@) s
), long AS (
    SELECT variable, value
    FROM v UNPIVOT INCLUDE NULLS (value FOR variable IN (pre_a_percent, post_a_percent, delta_hba, gap_days,
                                                         goal_target_post_rce_hct_percent, post_rce_hct_percent))
), basic AS (
    SELECT variable, count(value) AS n, count(*) - count(value) AS missing, avg(value) AS mean,
           CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS sd, min(value) AS min, max(value) AS max
    FROM long GROUP BY variable
), ranked AS (
    SELECT variable, value, row_number() OVER (PARTITION BY variable ORDER BY value) AS r,
           count(*) OVER (PARTITION BY variable) AS k
    FROM long WHERE value IS NOT NULL
), picks AS (
    SELECT variable, value, r, p.name,
           CASE WHEN k * p.p = floor(k * p.p) THEN greatest(CAST(k * p.p AS BIGINT), 1)
                ELSE CAST(ceil(k * p.p) AS BIGINT) END AS lo,
           CASE WHEN k * p.p = floor(k * p.p) THEN least(CAST(k * p.p AS BIGINT) + 1, k)
                ELSE CAST(ceil(k * p.p) AS BIGINT) END AS hi
    FROM ranked CROSS JOIN (VALUES ('median', 0.5), ('p25', 0.25), ('p75', 0.75)) AS p(name, p)
), quartiles AS (
    SELECT variable,
           (max(CASE WHEN name = 'median' AND r = lo THEN value END)
            + max(CASE WHEN name = 'median' AND r = hi THEN value END)) / 2 AS median,
           (max(CASE WHEN name = 'p25' AND r = lo THEN value END)
            + max(CASE WHEN name = 'p25' AND r = hi THEN value END)) / 2 AS p25,
           (max(CASE WHEN name = 'p75' AND r = lo THEN value END)
            + max(CASE WHEN name = 'p75' AND r = hi THEN value END)) / 2 AS p75
    FROM picks GROUP BY variable
)
SELECT b.variable, b.n, b.missing, b.mean, b.sd, q.median, b.min, b.max, q.p25, q.p75
FROM basic b LEFT JOIN quartiles q ON q.variable = b.variable
