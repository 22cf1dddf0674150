-- Average basket value and lines per basket, per source and year.
WITH lines AS (
  SELECT 'CHN' AS src, il.InvoiceId AS header_id,
         'CHN_' || CAST(i.CustomerId AS VARCHAR) AS customer_id,
         'CHN_' || CAST(il.TrackId AS VARCHAR) AS product_id,
         CASE WHEN regexp_full_match(i.InvoiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+00:00)?)?')
            THEN try_cast(regexp_replace(i.InvoiceDate, '\+00:00$', '') AS TIMESTAMP) END AS ts,
         CAST(il.Quantity AS INTEGER) AS qty,
         CAST(CAST(il.Quantity AS INTEGER) * CAST(il.UnitPrice AS DECIMAL(18,4)) AS DECIMAL(29,4)) AS amount
  FROM music_invoice_line il JOIN music_invoice i ON il.InvoiceId = i.InvoiceId
  UNION ALL
  SELECT 'NWD', od.OrderID, 'NWD_' || o.CustomerID, 'NWD_' || CAST(od.ProductID AS VARCHAR),
         CASE WHEN regexp_full_match(o.OrderDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+00:00)?)?')
            THEN try_cast(regexp_replace(o.OrderDate, '\+00:00$', '') AS TIMESTAMP) END,
         CAST(od.Quantity AS INTEGER),
         CAST(CAST(od.Quantity AS INTEGER) * CAST(od.UnitPrice AS DECIMAL(18,4)) AS DECIMAL(29,4))
  FROM goods_order_details od JOIN goods_orders o ON od.OrderID = o.OrderID
),
baskets AS (SELECT src, header_id, count(*) AS line_count, sum(amount) AS value, max(ts) AS ts FROM lines GROUP BY 1, 2)
SELECT src AS sourcesystemkey, CAST(year(ts) AS INTEGER) AS year, count(*) AS baskets,
       avg(CAST(value AS DOUBLE)) AS avg_value, avg(CAST(line_count AS DOUBLE)) AS avg_lines
FROM baskets WHERE ts IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2
