-- Pre against post HbA share per nomogram level, one row per distinct point with its multiplicity.
SELECT dhtr_likelihood_nomogram_results, pre_a_percent, post_a_percent, count(*) AS n
FROM (@@_visit_series@@) v
GROUP BY dhtr_likelihood_nomogram_results, pre_a_percent, post_a_percent
