-- Orders with no test row, and current tests still pending.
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
    SELECT DISTINCT lo.order_id, p.customer_id
    FROM lab_orders lo LEFT JOIN patients p ON p.customer_id = lo.customer_id
)
SELECT o.order_id, o.customer_id, CAST(NULL AS VARCHAR) AS analyte_name, CAST(NULL AS DECIMAL(18, 4)) AS result,
       'Order Did Not Crossover' AS explanation
FROM o WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.order_id = o.order_id)
UNION ALL
SELECT o.order_id, o.customer_id, a.analyte_name, CAST(NULL AS DECIMAL(18, 4)), 'Test Has Not Yet Resulted'
FROM cur c JOIN o ON o.order_id = c.order_id LEFT JOIN analytes a ON a.analyte_id = c.analyte_id
WHERE c.result IS NULL
ORDER BY 1, 3 NULLS LAST
