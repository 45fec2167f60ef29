-- Three control levels per analyte at 0.8, 1.0 and 1.2 x target mean; ranges +/-10% of the level mean.
WITH f(qc_level, factor) AS (VALUES ('1', 0.8), ('2', 1.0), ('3', 1.2)),
m AS (
    SELECT a.analyte_id, f.qc_level, round(a.analyte_mean * f.factor, 1) AS qc_mean FROM analytes a, f
)
SELECT analyte_id, qc_level,
       CAST(round(qc_mean * 0.9, 1) AS DECIMAL(18, 1)) AS qc_range_low,
       CAST(qc_mean AS DECIMAL(18, 1)) AS qc_mean,
       CAST(round(qc_mean * 1.1, 1) AS DECIMAL(18, 1)) AS qc_range_high
FROM m
