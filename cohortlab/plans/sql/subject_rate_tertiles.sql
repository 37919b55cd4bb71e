-- Patients split by the tertiles (linear interpolation) of their median delta_hba; a median equal to a cut goes up.
WITH medians AS (
    SELECT patient_id, median(delta_hba) AS median_delta_hba
    FROM (@@_visit_series@@) v
    WHERE delta_hba IS NOT NULL
    GROUP BY patient_id
), cuts AS (
    SELECT quantile_cont(median_delta_hba, 1.0 / 3.0) AS cut_low, quantile_cont(median_delta_hba, 2.0 / 3.0) AS cut_high
    FROM medians
)
SELECT patient_id, median_delta_hba, cut_low, cut_high,
       CASE WHEN median_delta_hba < cut_low THEN 'Group 1'
            WHEN median_delta_hba < cut_high THEN 'Group 2'
            ELSE 'Group 3' END AS tertile_group
FROM medians CROSS JOIN cuts
