-- Quantiles (linear interpolation), range and IQR of blood-unit age per product code over all unit rows.
SELECT product_code, count(*) AS n, min(age_of_unit) * 1.0 AS p0, quantile_cont(age_of_unit, 0.25) AS p25,
       quantile_cont(age_of_unit, 0.5) AS p50, quantile_cont(age_of_unit, 0.75) AS p75,
       max(age_of_unit) * 1.0 AS p100, (max(age_of_unit) - min(age_of_unit)) * 1.0 AS range,
       quantile_cont(age_of_unit, 0.75) - quantile_cont(age_of_unit, 0.25) AS iqr
FROM unit_ages
WHERE age_of_unit IS NOT NULL
GROUP BY product_code
