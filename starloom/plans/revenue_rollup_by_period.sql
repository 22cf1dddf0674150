-- Lines and revenue with subtotals per source and year, per source, and a grand total.
WITH lines AS (
  SELECT 'CHN' AS src, CASE WHEN regexp_full_match(i.InvoiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+00:00)?)?')
            THEN try_cast(regexp_replace(i.InvoiceDate, '\+00:00$', '') AS TIMESTAMP) END AS ts,
         CAST(il.Quantity AS INTEGER) * CAST(il.UnitPrice AS DECIMAL(18,4)) AS amount
  FROM music_invoice_line il JOIN music_invoice i ON il.InvoiceId = i.InvoiceId
  UNION ALL
  SELECT 'NWD', CASE WHEN regexp_full_match(o.OrderDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+00:00)?)?')
            THEN try_cast(regexp_replace(o.OrderDate, '\+00:00$', '') AS TIMESTAMP) END, CAST(od.Quantity AS INTEGER) * CAST(od.UnitPrice AS DECIMAL(18,4))
  FROM goods_order_details od JOIN goods_orders o ON od.OrderID = o.OrderID
),
d AS (SELECT src, CAST(year(ts) AS INTEGER) AS y, CAST(quarter(ts) AS INTEGER) AS q, amount FROM lines WHERE ts IS NOT NULL)
SELECT src AS sourcesystemkey, y AS year, q AS quarter,
       CASE grouping(src, y, q) WHEN 0 THEN 'quarter' WHEN 1 THEN 'year' WHEN 3 THEN 'source' ELSE 'total' END AS level,
       count(*) AS lines, CAST(sum(amount) AS DECIMAL(38,4)) AS revenue
FROM d GROUP BY ROLLUP (src, y, q)
