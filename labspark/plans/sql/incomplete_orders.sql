-- Tested orders whose set of tested analytes differs from their panel's analytes.
WITH o AS (SELECT DISTINCT order_id, panel_id FROM lab_orders),
sizes AS (SELECT panel_id, count(*) AS n_expected FROM analytes GROUP BY panel_id),
pairs AS (SELECT DISTINCT order_id, analyte_id FROM customer_tests),
t AS (
    SELECT o.order_id, o.panel_id, s.n_expected, a.panel_id AS home
    FROM pairs JOIN o ON o.order_id = pairs.order_id
    JOIN sizes s ON s.panel_id = o.panel_id
    LEFT JOIN analytes a ON a.analyte_id = pairs.analyte_id
)
SELECT order_id, panel_id, CAST(n_expected AS INTEGER) AS n_expected,
       CAST(sum(CASE WHEN home = panel_id THEN 1 ELSE 0 END) AS INTEGER) AS n_present,
       CAST(sum(CASE WHEN home = panel_id THEN 0 ELSE 1 END) AS INTEGER) AS n_extra
FROM t GROUP BY order_id, panel_id, n_expected
HAVING sum(CASE WHEN home = panel_id THEN 1 ELSE 0 END) <> n_expected OR sum(CASE WHEN home = panel_id THEN 0 ELSE 1 END) > 0
