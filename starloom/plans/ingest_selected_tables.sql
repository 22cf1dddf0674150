-- Rows landed per selected table.
SELECT 'nw_orders' AS table_name, count(*) AS row_count FROM goods_orders
UNION ALL
SELECT 'nw_order_details' AS table_name, count(*) AS row_count FROM goods_order_details
UNION ALL
SELECT 'nw_products' AS table_name, count(*) AS row_count FROM goods_products
UNION ALL
SELECT 'nw_customers' AS table_name, count(*) AS row_count FROM goods_customers
UNION ALL
SELECT 'cnk_invoice' AS table_name, count(*) AS row_count FROM music_invoice
UNION ALL
SELECT 'cnk_track' AS table_name, count(*) AS row_count FROM music_track
UNION ALL
SELECT 'cnk_customer' AS table_name, count(*) AS row_count FROM music_customer
