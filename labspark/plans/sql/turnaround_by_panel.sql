-- Minutes from order to each test's first result, per panel and order month.
WITH o AS (
    SELECT DISTINCT order_id, panel_id, order_date,
           epoch(order_date) + CAST(split_part(order_time, ':', 1) AS INTEGER) * 3600
           + CAST(split_part(order_time, ':', 2) AS INTEGER) * 60
           + COALESCE(CAST(NULLIF(split_part(order_time, ':', 3), '') AS INTEGER), 0) AS ordered
    FROM lab_orders
    WHERE panel_id IS NOT NULL AND order_date IS NOT NULL AND order_time IS NOT NULL
), f AS (
    SELECT test_id, order_id,
           min(epoch(result_date) + CAST(split_part(result_time, ':', 1) AS INTEGER) * 3600
               + CAST(split_part(result_time, ':', 2) AS INTEGER) * 60
               + COALESCE(CAST(NULLIF(split_part(result_time, ':', 3), '') AS INTEGER), 0)) AS first_result
    FROM customer_tests WHERE result IS NOT NULL GROUP BY test_id, order_id
)
SELECT o.panel_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month, count(*) AS n_tests,
       avg((f.first_result - o.ordered) / 60.0) AS mean_minutes, max((f.first_result - o.ordered) / 60.0) AS max_minutes
FROM f JOIN o ON o.order_id = f.order_id
GROUP BY o.panel_id, 2
