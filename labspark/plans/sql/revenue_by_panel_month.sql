-- Distinct dated orders of known panels, counted and priced per panel and month.
WITH o AS (SELECT DISTINCT * FROM lab_orders WHERE order_date IS NOT NULL)
SELECT o.panel_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month, pn.panel_name,
       count(*) AS n_orders, CAST(sum(pn.panel_charge) AS DECIMAL(22, 2)) AS revenue
FROM o JOIN panels pn ON pn.panel_id = o.panel_id
GROUP BY o.panel_id, 2, pn.panel_name
