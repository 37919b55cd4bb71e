-- Per genotype group: patients of the visit series (repeated subject lines repeat them), patients with a
-- rate, and the mean and sample SD of the per-patient mean decay rate.  Patient 52 is excluded from the
-- study; SS and SB0 thal form group 1, SC group 2, other genotypes no group.
WITH y AS (
    SELECT patient_id, avg(delta_hba) AS y FROM (@@_visit_series@@) v GROUP BY patient_id
), g AS (
    SELECT patient_1,
           CASE WHEN scd_genotype_7 IN ('SS', 'SB0 thal') THEN 'Group 1 - SS/SBO thal'
                WHEN scd_genotype_7 = 'SC' THEN 'Group 2 - SC' END AS scd_genotype_2cat
    FROM patients
    WHERE patient_1 IS NOT NULL AND patient_1 <> 52
)
SELECT g.scd_genotype_2cat, count(*) AS n_patients, count(y.y) AS n_rated, avg(y.y) AS mean_rate,
       CASE WHEN count(y.y) >= 2 THEN stddev_samp(y.y) END AS sd_rate
FROM y LEFT JOIN g ON y.patient_id = g.patient_1
GROUP BY g.scd_genotype_2cat
