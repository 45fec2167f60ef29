-- Label record of the highest-barcode sample of each order.
SELECT order_id, barcode_id, employee_id, customer_id, strftime(collection_date, '%Y-%m-%d') AS collection_date,
       printf('%02d:%02d', CAST(split_part(collection_time, ':', 1) AS INTEGER), CAST(split_part(collection_time, ':', 2) AS INTEGER)) AS collection_time,
       CAST(order_id AS VARCHAR) AS payload
FROM samples
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY barcode_id DESC) = 1
