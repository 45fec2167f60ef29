-- Mean and sample SD of runs per analyte and level, 2024-06-01 to 2024-08-31, rounded half to even to one place.
WITH runs AS (
    SELECT * FROM qc_values
    WHERE qc_date BETWEEN DATE '2024-06-01' AND DATE '2024-08-31'
    QUALIFY row_number() OVER (PARTITION BY qc_value_id ORDER BY qc_date) = 1
), g AS (
    SELECT a.analyte_name, q.qc_level, CAST(sum(runs.qc_value) * 10000 AS HUGEINT) AS total4, count(*) AS n,
           stddev_samp(runs.qc_value) AS sd
    FROM runs
    JOIN qc_analytes q ON q.qc_analyte_id = runs.qc_analyte_id
    LEFT JOIN analytes a ON a.analyte_id = q.analyte_id
    GROUP BY a.analyte_name, q.qc_level
)
SELECT analyte_name, qc_level, CAST(sign(total4) * (CASE WHEN 2 * (abs(total4) - (abs(total4) // (n * 1000)) * (n * 1000)) > (n * 1000) THEN (abs(total4) // (n * 1000)) + 1 WHEN 2 * (abs(total4) - (abs(total4) // (n * 1000)) * (n * 1000)) < (n * 1000) THEN (abs(total4) // (n * 1000)) ELSE (abs(total4) // (n * 1000)) + ((abs(total4) // (n * 1000)) % 2) END) AS DOUBLE) / 10 AS mean, round_even(sd, 1) AS std
FROM g
