-- Every order x current test, flagged against target mean +/- 2 target SD; numbered by order, test.
WITH feed AS (
    SELECT *,
           CAST(split_part(result_time, ':', 1) AS INTEGER) * 3600
         + CAST(split_part(result_time, ':', 2) AS INTEGER) * 60
         + COALESCE(CAST(NULLIF(split_part(result_time, ':', 3), '') AS INTEGER), 0) AS secs
    FROM customer_tests
), cur AS (
    SELECT test_id, analyte_id, order_id, result, result_date,
           printf('%02d:%02d:%02d', secs // 3600, (secs % 3600) // 60, secs % 60) AS result_time
    FROM feed
    QUALIFY row_number() OVER (
        PARTITION BY test_id
        ORDER BY result_date DESC NULLS LAST, secs DESC NULLS LAST, (result IS NOT NULL) DESC,
                 result DESC NULLS LAST, employee_id, analyte_id, order_id) = 1
), o AS (
    SELECT DISTINCT order_id, customer_id FROM lab_orders
), r AS (
    SELECT o.order_id, o.customer_id, p.first_name, p.last_name, a.analyte_name, c.result,
           a.units_of_measure, c.result_date, c.result_time, c.test_id,
           CASE WHEN c.result - a.analyte_mean > 2 * a.analyte_sd THEN 'High'
                WHEN c.result - a.analyte_mean < -2 * a.analyte_sd THEN 'Low'
                ELSE 'Normal' END AS alert
    FROM o
    LEFT JOIN cur c ON c.order_id = o.order_id
    LEFT JOIN patients p ON p.customer_id = o.customer_id
    LEFT JOIN analytes a ON a.analyte_id = c.analyte_id
)
SELECT row_number() OVER (ORDER BY order_id, test_id NULLS LAST) AS unique_id,
       order_id, customer_id, first_name, last_name, analyte_name, result, units_of_measure,
       result_date, result_time, alert
FROM r
