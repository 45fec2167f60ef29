-- One current row per test: latest (date, time); then a non-null result; then the larger result.
WITH feed AS (
    SELECT *,
           CAST(split_part(result_time, ':', 1) AS INTEGER) * 3600
         + CAST(split_part(result_time, ':', 2) AS INTEGER) * 60
         + COALESCE(CAST(NULLIF(split_part(result_time, ':', 3), '') AS INTEGER), 0) AS secs
    FROM customer_tests
)
SELECT test_id, employee_id, analyte_id, order_id, result, result_date,
       printf('%02d:%02d:%02d', secs // 3600, (secs % 3600) // 60, secs % 60) AS result_time
FROM feed
QUALIFY row_number() OVER (
    PARTITION BY test_id
    ORDER BY result_date DESC NULLS LAST, secs DESC NULLS LAST, (result IS NOT NULL) DESC,
             result DESC NULLS LAST, employee_id, analyte_id, order_id) = 1
