-- All-time mean and sample SD per series with runs, rounded half away from zero to one place.
-- The mean is rounded exactly from the integer sum of ten-thousandths (values have four decimals).
WITH runs AS (
    SELECT * FROM qc_values QUALIFY row_number() OVER (PARTITION BY qc_value_id ORDER BY qc_date) = 1
), st AS (
    SELECT qc_analyte_id, CAST(sum(qc_value) * 10000 AS HUGEINT) AS total4, count(*) AS n,
           stddev_samp(qc_value) AS sd
    FROM runs GROUP BY qc_analyte_id
), s AS (
    SELECT q.qc_analyte_id, q.qc_level, a.analyte_name, a.units_of_measure, z.make, z.model
    FROM qc_analytes q
    LEFT JOIN analytes a ON a.analyte_id = q.analyte_id
    LEFT JOIN analyzers z ON z.serial_id = q.serial_id
)
SELECT row_number() OVER (ORDER BY s.qc_level, s.analyte_name, s.qc_analyte_id) AS unique_id,
       s.qc_analyte_id, s.qc_level, s.analyte_name,
       CAST(CAST(sign(st.total4) * ((abs(st.total4) * 2 + 1000 * st.n) // (2000 * st.n)) AS DECIMAL(18, 0)) * 0.1
            AS DECIMAL(18, 1)) AS mean,
       round(st.sd, 1) AS sd,
       s.units_of_measure, s.make, s.model
FROM st JOIN s ON s.qc_analyte_id = st.qc_analyte_id
