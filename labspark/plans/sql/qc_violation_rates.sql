-- Share of control runs breaking any Westgard rule, per instrument and month.
WITH raw AS (
    SELECT *,
           CAST(split_part(qc_time, ':', 1) AS INTEGER) * 3600
         + CAST(split_part(qc_time, ':', 2) AS INTEGER) * 60
         + COALESCE(CAST(NULLIF(split_part(qc_time, ':', 3), '') AS INTEGER), 0) AS secs
    FROM qc_values
), runs AS (
    SELECT qc_value_id, qc_analyte_id, qc_value, qc_date, secs,
           printf('%02d:%02d:%02d', secs // 3600, (secs % 3600) // 60, secs % 60) AS qc_time
    FROM raw
    QUALIFY row_number() OVER (PARTITION BY qc_value_id ORDER BY qc_date, secs, qc_value, qc_analyte_id) = 1
), s AS (
    SELECT q.qc_analyte_id, q.qc_level, q.qc_mean, q.qc_range_low, q.serial_id, a.analyte_name
    FROM qc_analytes q LEFT JOIN analytes a ON a.analyte_id = q.analyte_id
), r AS (
    SELECT runs.*, s.qc_level, s.qc_mean, s.analyte_name, s.serial_id,
           runs.qc_value - s.qc_mean AS d,
           abs(s.qc_range_low - s.qc_mean) AS w,
           CASE WHEN abs(s.qc_range_low - s.qc_mean) <> 0
                THEN CAST(runs.qc_value - s.qc_mean AS DOUBLE) * 2.0 / CAST(abs(s.qc_range_low - s.qc_mean) AS DOUBLE) END AS sdi
    FROM runs JOIN s ON s.qc_analyte_id = runs.qc_analyte_id
), l AS (
    SELECT *, lag(d) OVER win AS pd, lag(sdi) OVER win AS psdi, lag(qc_value_id) OVER win AS pid
    FROM r WINDOW win AS (PARTITION BY qc_analyte_id ORDER BY qc_date, secs, qc_value_id)
), ev AS (
SELECT serial_id, qc_date, qc_time, analyte_name, qc_value, qc_mean,
       CAST(w AS DOUBLE) / 2.0 AS one_sd, sdi,
       CASE WHEN pid IS NULL THEN 0.0 ELSE psdi - sdi END AS delta_sdi,
       CASE WHEN abs(d) > w THEN 'VIOLATION' ELSE 'OK' END AS rule_1_2s,
       CASE WHEN (d > w AND d * 2 < w * 3 AND pd > w AND pd * 2 < w * 3)
              OR (-d > w AND -d * 2 < w * 3 AND -pd > w AND -pd * 2 < w * 3) THEN 'VIOLATION' ELSE 'OK' END AS rule_2_2s,
       CASE WHEN abs(d) * 2 > w * 3 THEN 'VIOLATION' ELSE 'OK' END AS rule_1_3s,
       CASE WHEN abs(pd - d) > w * 2 THEN 'VIOLATION' ELSE 'OK' END AS rule_r_4s
FROM l
)
SELECT ev.serial_id, CAST(date_trunc('month', ev.qc_date) AS DATE) AS month, z.make, z.model, count(*) AS n_runs,
       sum(CASE WHEN 'VIOLATION' IN (rule_1_2s, rule_2_2s, rule_1_3s, rule_r_4s) THEN 1 ELSE 0 END) AS n_flagged,
       sum(CASE WHEN rule_1_3s = 'VIOLATION' THEN 1 ELSE 0 END) AS n_1_3s,
       sum(CASE WHEN 'VIOLATION' IN (rule_1_2s, rule_2_2s, rule_1_3s, rule_r_4s) THEN 1 ELSE 0 END) / count(*) AS rate
FROM ev LEFT JOIN analyzers z ON z.serial_id = ev.serial_id
GROUP BY ev.serial_id, 2, z.make, z.model
