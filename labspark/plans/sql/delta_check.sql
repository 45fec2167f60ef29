-- Each resulted test of a patient beside the same patient's previous result of that analyte.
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
    SELECT DISTINCT order_id, customer_id FROM lab_orders WHERE customer_id IS NOT NULL
), t AS (
    SELECT c.*, o.customer_id FROM cur c JOIN o ON o.order_id = c.order_id WHERE c.result IS NOT NULL
), l AS (
    SELECT *, lag(result) OVER win AS previous_result, lag(result_date) OVER win AS previous_date
    FROM t WINDOW win AS (PARTITION BY customer_id, analyte_id ORDER BY result_date, secs, test_id)
)
SELECT test_id, customer_id, analyte_id, result, previous_result,
       CAST(result - previous_result AS DECIMAL(19, 4)) AS delta,
       CAST(result_date - previous_date AS INTEGER) AS days_between
FROM l
