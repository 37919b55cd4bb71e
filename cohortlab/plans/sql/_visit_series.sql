-- Visit series of the exchange sheet: both HbA shares present, numbered per patient
-- by (calendar date, workbook, sheet line), with day gaps and 28-day decay rates.
WITH lines AS (
  SELECT workbook, sheet_row, patient_id, CAST(date_of_rce AS DATE) AS date_of_rce,
         CASE WHEN regexp_matches(trim(pre_a_percent), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(pre_a_percent) AS DOUBLE) END AS pre_a_percent,
         CASE WHEN regexp_matches(trim(post_a_percent), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(post_a_percent) AS DOUBLE) END AS post_a_percent,
         CASE WHEN regexp_matches(trim(goal_target_post_rce_hct_percent), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(goal_target_post_rce_hct_percent) AS DOUBLE) END AS goal_target_post_rce_hct_percent,
         CASE WHEN regexp_matches(trim(goal_target_post_rce_hb_s_percent), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(goal_target_post_rce_hb_s_percent) AS DOUBLE) END AS goal_target_post_rce_hb_s_percent,
         CASE WHEN regexp_matches(trim(post_rce_hct_percent), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(post_rce_hct_percent) AS DOUBLE) END AS post_rce_hct_percent,
         CASE WHEN dhtr_likelihood_nomogram_results = 'N/A' THEN NULL ELSE dhtr_likelihood_nomogram_results END AS dhtr_likelihood_nomogram_results,
         CASE WHEN regexp_matches(trim(pre_rce_hb_g_d_l), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(pre_rce_hb_g_d_l) AS DOUBLE) END AS pre_gdl,
         CASE WHEN regexp_matches(trim(pre_rce_hb_a1_percent), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(pre_rce_hb_a1_percent) AS DOUBLE) END AS pre_a1,
         CASE WHEN regexp_matches(trim(pre_rce_hb_a2_percent), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(pre_rce_hb_a2_percent) AS DOUBLE) END AS pre_a2,
         CASE WHEN regexp_matches(trim(pre_rce_hb_c_percent), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(pre_rce_hb_c_percent) AS DOUBLE) END AS pre_c,
         CASE WHEN regexp_matches(trim(post_rce_hb_g_d_l), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(post_rce_hb_g_d_l) AS DOUBLE) END AS post_gdl,
         CASE WHEN regexp_matches(trim(post_rce_hb_a1_percent), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(post_rce_hb_a1_percent) AS DOUBLE) END AS post_a1,
         CASE WHEN regexp_matches(trim(post_rce_hb_a2_percent), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(post_rce_hb_a2_percent) AS DOUBLE) END AS post_a2,
         CASE WHEN regexp_matches(trim(post_rce_hb_c_percent), '^[+-]?[0-9]+(\.[0-9]+)?$') THEN CAST(trim(post_rce_hb_c_percent) AS DOUBLE) END AS post_c
  FROM procedures
  WHERE patient_id IS NOT NULL AND patient_id <> 52
), kept AS (
  SELECT *, pre_gdl * (pre_a1 / 100 + pre_a2 / 100 + pre_c / 100) AS hba_gdl_pre,
            post_gdl * (post_a1 / 100 + post_a2 / 100 + post_c / 100) AS hba_gdl_post,
            row_number() OVER (PARTITION BY patient_id ORDER BY date_of_rce NULLS LAST, workbook, sheet_row) AS visit_number
  FROM lines WHERE pre_a_percent IS NOT NULL AND post_a_percent IS NOT NULL
), linked AS (
  SELECT *,
    date_diff('day', lag(date_of_rce) OVER w, date_of_rce) AS gap_days,
    date_diff('day', date_of_rce, lead(date_of_rce) OVER w) AS next_gap,
    lead(pre_a_percent) OVER w AS next_pre, lead(hba_gdl_pre) OVER w AS next_gdl_pre
  FROM kept WINDOW w AS (PARTITION BY patient_id ORDER BY visit_number)
)
SELECT workbook, sheet_row, patient_id, date_of_rce, visit_number, 'Procedure' || visit_number AS rce_procedure,
       gap_days, pre_a_percent, post_a_percent,
       CASE WHEN next_gap <> 0 THEN (post_a_percent - next_pre) / next_gap * 28 END AS delta_hba,
       goal_target_post_rce_hct_percent, goal_target_post_rce_hb_s_percent, post_rce_hct_percent,
       dhtr_likelihood_nomogram_results, hba_gdl_pre, hba_gdl_post,
       CASE WHEN next_gap <> 0 THEN (hba_gdl_post - next_gdl_pre) / next_gap * 28 END AS delta_hba_gdl
FROM linked
