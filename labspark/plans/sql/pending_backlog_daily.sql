-- Tests opened but not closed at the end of each day, with the day's openings and closings.
WITH t AS (
    SELECT test_id, min(result_date) AS opened, min(CASE WHEN result IS NOT NULL THEN result_date END) AS closed
    FROM customer_tests GROUP BY test_id
), days AS (
    SELECT CAST(unnest(generate_series((SELECT min(result_date) FROM customer_tests),
                                       (SELECT max(result_date) FROM customer_tests), INTERVAL 1 DAY)) AS DATE) AS day
), op AS (SELECT opened AS day, count(*) AS n FROM t GROUP BY 1),
cl AS (SELECT closed AS day, count(*) AS n FROM t WHERE closed IS NOT NULL GROUP BY 1),
d AS (
    SELECT days.day, COALESCE(op.n, 0) AS opened_today, COALESCE(cl.n, 0) AS closed_today
    FROM days LEFT JOIN op ON op.day = days.day LEFT JOIN cl ON cl.day = days.day
)
SELECT day,
       CAST(sum(opened_today) OVER (ORDER BY day) - sum(closed_today) OVER (ORDER BY day) AS BIGINT) AS backlog,
       CAST(opened_today AS BIGINT) AS opened_today, CAST(closed_today AS BIGINT) AS closed_today
FROM d
