-- Sodium and potassium runs of 2025-01-01 to 2025-03-31 with the group's mean and mean +/- 2 SD.
WITH runs AS (
    SELECT r.qc_value_id, a.analyte_name, q.qc_level, r.qc_date, r.qc_value
    FROM qc_values r
    JOIN qc_analytes q ON q.qc_analyte_id = r.qc_analyte_id
    LEFT JOIN analytes a ON a.analyte_id = q.analyte_id
    WHERE r.qc_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'
      AND a.analyte_name IN ('SODIUM', 'POTASSIUM')
    QUALIFY row_number() OVER (PARTITION BY r.qc_value_id ORDER BY r.qc_date) = 1
), g AS (
    SELECT analyte_name, qc_level, avg(qc_value) AS mean, stddev_samp(qc_value) AS sd
    FROM runs GROUP BY analyte_name, qc_level
)
SELECT runs.qc_value_id, runs.analyte_name, runs.qc_level, runs.qc_date, runs.qc_value,
       CAST(g.mean AS DOUBLE) AS mean, g.mean - 2 * g.sd AS lower_limit, g.mean + 2 * g.sd AS upper_limit
FROM runs JOIN g USING (analyte_name, qc_level)
