-- Customers of each first-purchase month cohort buying k months later.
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
m AS (SELECT DISTINCT src, customer_id, year(ts) * 12 + month(ts) - 1 AS mi
      FROM lines WHERE customer_id IS NOT NULL AND ts IS NOT NULL),
f AS (SELECT src, customer_id, min(mi) AS first_mi FROM m GROUP BY 1, 2),
s AS (SELECT src, first_mi, count(*) AS cohort_size FROM f GROUP BY 1, 2)
SELECT m.src AS sourcesystemkey, CAST((f.first_mi // 12) * 100 + f.first_mi % 12 + 1 AS INTEGER) AS cohort,
       CAST(m.mi - f.first_mi AS INTEGER) AS months_since, count(*) AS customers, any_value(s.cohort_size) AS cohort_size
FROM m JOIN f USING (src, customer_id) JOIN s ON s.src = f.src AND s.first_mi = f.first_mi
GROUP BY 1, 2, 3
