-- Orders without a sample, once per current test, with the tube the panel needs.
WITH feed AS (
    SELECT *,
           CAST(split_part(result_time, ':', 1) AS INTEGER) * 3600
         + CAST(split_part(result_time, ':', 2) AS INTEGER) * 60
         + COALESCE(CAST(NULLIF(split_part(result_time, ':', 3), '') AS INTEGER), 0) AS secs
    FROM customer_tests
), tests AS (
    SELECT test_id, order_id
    FROM feed
    QUALIFY row_number() OVER (
        PARTITION BY test_id
        ORDER BY result_date DESC NULLS LAST, secs DESC NULLS LAST, (result IS NOT NULL) DESC,
                 result DESC NULLS LAST, employee_id, analyte_id, order_id) = 1
), o AS (SELECT DISTINCT * FROM lab_orders),
waiting AS (SELECT * FROM o WHERE order_id NOT IN (SELECT order_id FROM samples)),
r AS (
    SELECT w.order_id, w.customer_id, p.first_name, p.last_name, pn.panel_name,
           CAST(NULL AS BIGINT) AS barcode_id, pn.container_type, pn.container_color, pn.sample_type, t.test_id
    FROM waiting w
    LEFT JOIN tests t ON t.order_id = w.order_id
    LEFT JOIN panels pn ON pn.panel_id = w.panel_id
    LEFT JOIN patients p ON p.customer_id = w.customer_id
)
SELECT row_number() OVER (ORDER BY customer_id NULLS LAST, order_id, test_id NULLS LAST) AS unique_id,
       order_id, customer_id, first_name, last_name, panel_name, barcode_id, container_type, container_color, sample_type
FROM r
