-- One row per order with the patient's name and the panel's current price; numbered by order id.
WITH o AS (SELECT DISTINCT * FROM lab_orders)
SELECT row_number() OVER (ORDER BY o.order_id) AS unique_id, o.customer_id, o.order_id,
       p.first_name, p.last_name, pn.panel_charge
FROM o
LEFT JOIN patients p ON p.customer_id = o.customer_id
LEFT JOIN panels pn ON pn.panel_id = o.panel_id
