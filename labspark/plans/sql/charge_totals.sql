-- Sum of panel prices over each customer's distinct orders.
WITH o AS (SELECT DISTINCT * FROM lab_orders WHERE customer_id IS NOT NULL),
t AS (
    SELECT o.customer_id, CAST(sum(pn.panel_charge) AS DECIMAL(22, 2)) AS total_charge
    FROM o LEFT JOIN panels pn ON pn.panel_id = o.panel_id
    GROUP BY o.customer_id
)
SELECT t.customer_id, p.first_name, p.last_name, t.total_charge
FROM t LEFT JOIN patients p ON p.customer_id = t.customer_id
