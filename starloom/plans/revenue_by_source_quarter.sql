-- Units and revenue per source system, year and quarter over line-header pairs whose date
-- key falls in a calendar from 1995-01-01 to 2030-12-31.
WITH lines AS (
  SELECT 'CHN' AS src, il.Quantity AS q, il.UnitPrice AS p, CASE WHEN regexp_full_match(i.InvoiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+00:00)?)?')
              THEN try_cast(regexp_replace(i.InvoiceDate, '\+00:00$', '') AS TIMESTAMP) END AS ts
  FROM music_invoice_line il JOIN music_invoice i ON il.InvoiceId = i.InvoiceId
  UNION ALL
  SELECT 'NWD', od.Quantity, od.UnitPrice, CASE WHEN regexp_full_match(o.OrderDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+00:00)?)?')
              THEN try_cast(regexp_replace(o.OrderDate, '\+00:00$', '') AS TIMESTAMP) END
  FROM goods_order_details od JOIN goods_orders o ON od.OrderID = o.OrderID
)
SELECT CASE src WHEN 'CHN' THEN 'Chinook' ELSE 'Northwind' END AS source_system_name,
       CAST(year(ts) AS INTEGER) AS year, CAST(quarter(ts) AS INTEGER) AS quarter,
       CAST(sum(CAST(q AS INTEGER)) AS BIGINT) AS total_quantity,
       CAST(sum(CAST(q AS INTEGER) * CAST(p AS DECIMAL(18,4))) AS DECIMAL(38,4)) AS total_amount
FROM lines
WHERE CAST(ts AS DATE) BETWEEN DATE '1995-01-01' AND DATE '2030-12-31'
GROUP BY 1, 2, 3
