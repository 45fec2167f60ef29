-- Laboratory GFR of each current creatinine test: round(age/10 + result*10 + 60, 1), as of 2025-07-01.
WITH feed AS (
    SELECT *,
           CAST(split_part(result_time, ':', 1) AS INTEGER) * 3600
         + CAST(split_part(result_time, ':', 2) AS INTEGER) * 60
         + COALESCE(CAST(NULLIF(split_part(result_time, ':', 3), '') AS INTEGER), 0) AS secs
    FROM customer_tests
), cur AS (
    SELECT test_id, analyte_id, order_id, result
    FROM feed
    QUALIFY row_number() OVER (
        PARTITION BY test_id
        ORDER BY result_date DESC NULLS LAST, secs DESC NULLS LAST, (result IS NOT NULL) DESC,
                 result DESC NULLS LAST, employee_id, analyte_id, order_id) = 1
), o AS (
    SELECT DISTINCT order_id, customer_id FROM lab_orders
), aged AS (
    SELECT c.order_id, c.analyte_id, c.test_id, c.result,
           year(DATE '2025-07-01') - year(p.date_of_birth)
             - CASE WHEN 7 < month(p.date_of_birth)
                      OR (7 = month(p.date_of_birth) AND 1 < day(p.date_of_birth)) THEN 1 ELSE 0 END AS age
    FROM cur c
    JOIN analytes a ON a.analyte_id = c.analyte_id AND a.analyte_name = 'CREATININE'
    LEFT JOIN o ON o.order_id = c.order_id
    LEFT JOIN patients p ON p.customer_id = o.customer_id
)
SELECT order_id, analyte_id, test_id,
       CAST(round(CAST(age AS DECIMAL(18, 0)) * 0.1 + result * 10 + 60, 1) AS DECIMAL(18, 1)) AS gfr
FROM aged
