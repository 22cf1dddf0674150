-- Revenue change against the preceding calendar month, per source.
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
monthly AS (
  SELECT src AS sourcesystemkey, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
         count(*) AS lines, CAST(sum(qty) AS BIGINT) AS quantity, CAST(sum(amount) AS DECIMAL(38,4)) AS revenue
  FROM lines WHERE ts IS NOT NULL GROUP BY 1, 2, 3
)
SELECT m.sourcesystemkey, m.year, m.month, m.revenue, p.revenue AS previous_revenue,
       CASE WHEN p.revenue IS NOT NULL AND m.revenue IS NOT NULL AND p.revenue <> 0
            THEN CAST((m.revenue - p.revenue) AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS growth
FROM monthly m LEFT JOIN monthly p
  ON p.sourcesystemkey = m.sourcesystemkey AND p.year * 12 + p.month = m.year * 12 + m.month - 1
