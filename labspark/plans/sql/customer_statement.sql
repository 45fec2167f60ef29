-- The orders of one customer with their current prices and the total.
WITH own AS (
    SELECT DISTINCT order_id, customer_id, panel_id FROM lab_orders WHERE customer_id = 100000
)
SELECT own.customer_id, own.order_id, p.first_name, p.last_name, n.panel_charge,
       CAST(sum(n.panel_charge) OVER () AS DECIMAL(22, 2)) AS total_charge
FROM own LEFT JOIN panels n USING (panel_id) LEFT JOIN patients p ON p.customer_id = own.customer_id
