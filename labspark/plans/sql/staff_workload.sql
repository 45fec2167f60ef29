-- Resulted current tests and collected tubes per employee and month.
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
), r AS (
    SELECT employee_id, CAST(date_trunc('month', result_date) AS DATE) AS month, count(*) AS n_results
    FROM cur WHERE result IS NOT NULL GROUP BY 1, 2
), c AS (
    SELECT employee_id, CAST(date_trunc('month', collection_date) AS DATE) AS month, count(*) AS n_collections
    FROM samples GROUP BY 1, 2
)
SELECT COALESCE(r.employee_id, c.employee_id) AS employee_id, COALESCE(r.month, c.month) AS month,
       COALESCE(r.n_results, 0) AS n_results, COALESCE(c.n_collections, 0) AS n_collections
FROM r FULL OUTER JOIN c ON r.employee_id = c.employee_id AND r.month = c.month
