-- Monthly run count, mean, SD, CV % and bias % against the assigned mean, per series.
WITH runs AS (
    SELECT * FROM qc_values QUALIFY row_number() OVER (PARTITION BY qc_value_id ORDER BY qc_date) = 1
), m AS (
    SELECT qc_analyte_id, date_trunc('month', qc_date) AS month, count(*) AS n_runs,
           avg(qc_value) AS mean, stddev_samp(qc_value) AS sd
    FROM runs GROUP BY 1, 2
)
SELECT m.qc_analyte_id, CAST(m.month AS DATE) AS month, m.n_runs, CAST(m.mean AS DOUBLE) AS mean, m.sd,
       100.0 * m.sd / m.mean AS cv_pct,
       100.0 * (m.mean - CAST(q.qc_mean AS DOUBLE)) / CAST(q.qc_mean AS DOUBLE) AS bias_pct
FROM m JOIN qc_analytes q ON q.qc_analyte_id = m.qc_analyte_id
