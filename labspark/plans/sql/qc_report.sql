-- Every distinct control run flagged against its series' assigned range, plus one row per empty series.
WITH raw AS (
    SELECT *,
           CAST(split_part(qc_time, ':', 1) AS INTEGER) * 3600
         + CAST(split_part(qc_time, ':', 2) AS INTEGER) * 60
         + COALESCE(CAST(NULLIF(split_part(qc_time, ':', 3), '') AS INTEGER), 0) AS secs
    FROM qc_values
), runs AS (
    SELECT qc_value_id, qc_analyte_id, qc_value, qc_date,
           printf('%02d:%02d:%02d', secs // 3600, (secs % 3600) // 60, secs % 60) AS qc_time
    FROM raw
    QUALIFY row_number() OVER (PARTITION BY qc_value_id ORDER BY qc_date, secs, qc_value, qc_analyte_id) = 1
), s AS (
    SELECT q.qc_analyte_id, q.qc_level, q.qc_range_low, q.qc_range_high, a.analyte_name, a.units_of_measure, z.make, z.model
    FROM qc_analytes q
    LEFT JOIN analytes a ON a.analyte_id = q.analyte_id
    LEFT JOIN analyzers z ON z.serial_id = q.serial_id
), r AS (
    SELECT runs.qc_value_id, runs.qc_date, runs.qc_time, s.qc_level, s.analyte_name, runs.qc_value,
           s.units_of_measure, s.make, s.model,
           CASE WHEN runs.qc_value > s.qc_range_high THEN 'High'
                WHEN runs.qc_value < s.qc_range_low THEN 'Low' ELSE 'Normal' END AS alert
    FROM runs LEFT JOIN s ON s.qc_analyte_id = runs.qc_analyte_id
    UNION ALL
    SELECT NULL, NULL, NULL, s.qc_level, s.analyte_name, NULL, s.units_of_measure, s.make, s.model, 'Normal'
    FROM s WHERE s.qc_analyte_id NOT IN (SELECT qc_analyte_id FROM qc_values)
)
SELECT row_number() OVER (ORDER BY qc_level NULLS LAST, analyte_name NULLS LAST, qc_value_id NULLS LAST) AS unique_id,
       qc_date, qc_time, qc_level, analyte_name, qc_value, units_of_measure, make, model, alert
FROM r
