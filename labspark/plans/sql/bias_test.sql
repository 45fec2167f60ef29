-- Observed mean (half to even, 2 places) of 2025 H1 report results per analyte minus the target mean, with the 1-df t tail.
WITH feed AS (
    SELECT *,
           CAST(split_part(result_time, ':', 1) AS INTEGER) * 3600
         + CAST(split_part(result_time, ':', 2) AS INTEGER) * 60
         + COALESCE(CAST(NULLIF(split_part(result_time, ':', 3), '') AS INTEGER), 0) AS secs
    FROM customer_tests
), cur AS (
    SELECT test_id, employee_id, analyte_id, order_id, result, result_date, secs,
           printf('%02d:%02d:%02d', secs // 3600, (secs % 3600) // 60, secs % 60) AS result_time
    FROM feed
    QUALIFY row_number() OVER (
        PARTITION BY test_id
        ORDER BY result_date DESC NULLS LAST, secs DESC NULLS LAST, (result IS NOT NULL) DESC,
                 result DESC NULLS LAST, employee_id, analyte_id, order_id) = 1
), o AS (
    SELECT DISTINCT order_id, customer_id FROM lab_orders
), r AS (
    SELECT o.order_id, o.customer_id, p.first_name, p.last_name, p.date_of_birth, a.analyte_name, c.result,
           a.units_of_measure, c.result_date, c.result_time, c.test_id,
           CASE WHEN c.result - a.analyte_mean > 2 * a.analyte_sd THEN 'High'
                WHEN c.result - a.analyte_mean < -2 * a.analyte_sd THEN 'Low'
                ELSE 'Normal' END AS alert
    FROM o
    LEFT JOIN cur c ON c.order_id = o.order_id
    LEFT JOIN patients p ON p.customer_id = o.customer_id
    LEFT JOIN analytes a ON a.analyte_id = c.analyte_id
), g AS (
    SELECT order_id,
           round(CAST(year(DATE '2025-07-01') - year(date_of_birth)
             - CASE WHEN 7 < month(date_of_birth) OR (7 = month(date_of_birth) AND 1 < day(date_of_birth))
                    THEN 1 ELSE 0 END AS DECIMAL(18, 0)) * 0.1 + result * 10 + 60, 1) AS gfr
    FROM r
    WHERE analyte_name = 'CREATININE'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY test_id DESC) = 1
), report AS (
    SELECT row_number() OVER (ORDER BY r.order_id, r.test_id NULLS LAST) AS unique_id,
           r.order_id, r.customer_id, r.first_name, r.last_name, r.analyte_name,
           CASE WHEN r.analyte_name = 'GFR' AND g.order_id IS NOT NULL THEN CAST(g.gfr AS DECIMAL(18, 4))
                ELSE r.result END AS result,
           r.units_of_measure, r.result_date, r.result_time, r.alert
    FROM r LEFT JOIN g ON g.order_id = r.order_id
), p AS (
    SELECT analyte_name, CAST(sum(result) * 10000 AS HUGEINT) AS total4, count(result) AS m, stddev_samp(result) AS sd
    FROM report
    WHERE result_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30' AND result IS NOT NULL
    GROUP BY analyte_name
), q AS (
    SELECT p.*, CAST(sign(total4) * (CASE WHEN 2 * (abs(total4) - (abs(total4) // (m * 100)) * (m * 100)) > (m * 100) THEN (abs(total4) // (m * 100)) + 1 WHEN 2 * (abs(total4) - (abs(total4) // (m * 100)) * (m * 100)) < (m * 100) THEN (abs(total4) // (m * 100)) ELSE (abs(total4) // (m * 100)) + ((abs(total4) // (m * 100)) % 2) END) AS DOUBLE) / 100 AS mean FROM p
)
SELECT q.analyte_name, a.analyte_mean, a.analyte_sd, q.mean, round_even(q.sd, 2) AS std,
       CAST(CAST(round(q.mean * 100) AS DECIMAL(38, 0)) * 0.01 - a.analyte_mean AS DOUBLE) AS z_score,
       atan2(1, abs(CAST(CAST(round(q.mean * 100) AS DECIMAL(38, 0)) * 0.01 - a.analyte_mean AS DOUBLE))) / pi() AS p_value
FROM q LEFT JOIN analytes a ON a.analyte_name = q.analyte_name
