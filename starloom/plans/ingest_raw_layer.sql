-- Rows landed per raw table: every row of each store table.
SELECT 'chinook_raw_genre' AS table_name, count(*) AS row_count FROM music_genre
UNION ALL
SELECT 'chinook_raw_employee' AS table_name, count(*) AS row_count FROM music_employee
UNION ALL
SELECT 'chinook_raw_customer' AS table_name, count(*) AS row_count FROM music_customer
UNION ALL
SELECT 'chinook_raw_track' AS table_name, count(*) AS row_count FROM music_track
UNION ALL
SELECT 'chinook_raw_invoice' AS table_name, count(*) AS row_count FROM music_invoice
UNION ALL
SELECT 'chinook_raw_invoice_line' AS table_name, count(*) AS row_count FROM music_invoice_line
UNION ALL
SELECT 'nw_raw_categories' AS table_name, count(*) AS row_count FROM goods_categories
UNION ALL
SELECT 'nw_raw_employees' AS table_name, count(*) AS row_count FROM goods_employees
UNION ALL
SELECT 'nw_raw_customers' AS table_name, count(*) AS row_count FROM goods_customers
UNION ALL
SELECT 'nw_raw_products' AS table_name, count(*) AS row_count FROM goods_products
UNION ALL
SELECT 'nw_raw_orders' AS table_name, count(*) AS row_count FROM goods_orders
UNION ALL
SELECT 'nw_raw_order_details' AS table_name, count(*) AS row_count FROM goods_order_details
