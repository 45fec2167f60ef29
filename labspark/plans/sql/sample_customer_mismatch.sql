-- Samples of known orders whose customer differs from the order's (also a null order customer).
WITH o AS (SELECT DISTINCT order_id, customer_id FROM lab_orders)
SELECT s.barcode_id, s.order_id, s.customer_id AS sample_customer_id, o.customer_id AS order_customer_id
FROM samples s JOIN o ON o.order_id = s.order_id
WHERE s.customer_id IS DISTINCT FROM o.customer_id
