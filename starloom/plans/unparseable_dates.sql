-- Distinct non-NULL date texts that do not parse, per table and column.
SELECT 'music_invoice' AS table_name, 'InvoiceDate' AS column_name, InvoiceDate AS raw_value, count(*) AS row_count
FROM music_invoice WHERE InvoiceDate IS NOT NULL AND (CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+00:00)?)?')
            THEN try_cast(regexp_replace(InvoiceDate, '\+00:00$', '') AS TIMESTAMP) END) IS NULL GROUP BY InvoiceDate
UNION ALL
SELECT 'music_employee' AS table_name, 'BirthDate' AS column_name, BirthDate AS raw_value, count(*) AS row_count
FROM music_employee WHERE BirthDate IS NOT NULL AND (CASE WHEN regexp_full_match(BirthDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+00:00)?)?')
            THEN try_cast(regexp_replace(BirthDate, '\+00:00$', '') AS TIMESTAMP) END) IS NULL GROUP BY BirthDate
UNION ALL
SELECT 'music_employee' AS table_name, 'HireDate' AS column_name, HireDate AS raw_value, count(*) AS row_count
FROM music_employee WHERE HireDate IS NOT NULL AND (CASE WHEN regexp_full_match(HireDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+00:00)?)?')
            THEN try_cast(regexp_replace(HireDate, '\+00:00$', '') AS TIMESTAMP) END) IS NULL GROUP BY HireDate
UNION ALL
SELECT 'goods_orders' AS table_name, 'OrderDate' AS column_name, OrderDate AS raw_value, count(*) AS row_count
FROM goods_orders WHERE OrderDate IS NOT NULL AND (CASE WHEN regexp_full_match(OrderDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+00:00)?)?')
            THEN try_cast(regexp_replace(OrderDate, '\+00:00$', '') AS TIMESTAMP) END) IS NULL GROUP BY OrderDate
UNION ALL
SELECT 'goods_orders' AS table_name, 'RequiredDate' AS column_name, RequiredDate AS raw_value, count(*) AS row_count
FROM goods_orders WHERE RequiredDate IS NOT NULL AND (CASE WHEN regexp_full_match(RequiredDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+00:00)?)?')
            THEN try_cast(regexp_replace(RequiredDate, '\+00:00$', '') AS TIMESTAMP) END) IS NULL GROUP BY RequiredDate
UNION ALL
SELECT 'goods_orders' AS table_name, 'ShippedDate' AS column_name, ShippedDate AS raw_value, count(*) AS row_count
FROM goods_orders WHERE ShippedDate IS NOT NULL AND (CASE WHEN regexp_full_match(ShippedDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+00:00)?)?')
            THEN try_cast(regexp_replace(ShippedDate, '\+00:00$', '') AS TIMESTAMP) END) IS NULL GROUP BY ShippedDate
UNION ALL
SELECT 'goods_employees' AS table_name, 'BirthDate' AS column_name, BirthDate AS raw_value, count(*) AS row_count
FROM goods_employees WHERE BirthDate IS NOT NULL AND (CASE WHEN regexp_full_match(BirthDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+00:00)?)?')
            THEN try_cast(regexp_replace(BirthDate, '\+00:00$', '') AS TIMESTAMP) END) IS NULL GROUP BY BirthDate
UNION ALL
SELECT 'goods_employees' AS table_name, 'HireDate' AS column_name, HireDate AS raw_value, count(*) AS row_count
FROM goods_employees WHERE HireDate IS NOT NULL AND (CASE WHEN regexp_full_match(HireDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+00:00)?)?')
            THEN try_cast(regexp_replace(HireDate, '\+00:00$', '') AS TIMESTAMP) END) IS NULL GROUP BY HireDate
