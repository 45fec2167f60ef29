-- Reported results that differ from the report before them, by moment and then value.
WITH reports AS (
    SELECT DISTINCT test_id, result,
           CAST(result_date AS TIMESTAMP)
         + to_seconds(CAST(split_part(result_time, ':', 1) AS INTEGER) * 3600
                    + CAST(split_part(result_time, ':', 2) AS INTEGER) * 60
                    + COALESCE(CAST(NULLIF(split_part(result_time, ':', 3), '') AS INTEGER), 0)) AS corrected_at
    FROM customer_tests WHERE result IS NOT NULL
), ordered AS (
    SELECT *, lag(result) OVER (PARTITION BY test_id ORDER BY corrected_at, result) AS previous_result FROM reports
)
SELECT test_id, corrected_at, previous_result, result FROM ordered WHERE result <> previous_result
