-- Rows landed per store table.
SELECT 'music_genre' AS table_name, count(*) AS row_count FROM music_genre
UNION ALL
SELECT 'music_employee' AS table_name, count(*) AS row_count FROM music_employee
UNION ALL
SELECT 'music_customer' AS table_name, count(*) AS row_count FROM music_customer
UNION ALL
SELECT 'music_track' AS table_name, count(*) AS row_count FROM music_track
UNION ALL
SELECT 'music_invoice' AS table_name, count(*) AS row_count FROM music_invoice
UNION ALL
SELECT 'music_invoice_line' AS table_name, count(*) AS row_count FROM music_invoice_line
UNION ALL
SELECT 'goods_categories' AS table_name, count(*) AS row_count FROM goods_categories
UNION ALL
SELECT 'goods_employees' AS table_name, count(*) AS row_count FROM goods_employees
UNION ALL
SELECT 'goods_customers' AS table_name, count(*) AS row_count FROM goods_customers
UNION ALL
SELECT 'goods_products' AS table_name, count(*) AS row_count FROM goods_products
UNION ALL
SELECT 'goods_orders' AS table_name, count(*) AS row_count FROM goods_orders
UNION ALL
SELECT 'goods_order_details' AS table_name, count(*) AS row_count FROM goods_order_details
