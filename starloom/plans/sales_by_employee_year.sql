-- Lines and revenue per credited employee and year.
WITH l AS (
  SELECT 'CHN_' || CAST(c.SupportRepId AS VARCHAR) AS employee_id, CASE WHEN regexp_full_match(i.InvoiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+00:00)?)?')
            THEN try_cast(regexp_replace(i.InvoiceDate, '\+00:00$', '') AS TIMESTAMP) END AS ts,
         CAST(il.Quantity AS INTEGER) * CAST(il.UnitPrice AS DECIMAL(18,4)) AS amount
  FROM music_invoice_line il JOIN music_invoice i ON il.InvoiceId = i.InvoiceId
  LEFT JOIN music_customer c ON c.CustomerId = i.CustomerId
  UNION ALL
  SELECT 'NWD_' || CAST(o.EmployeeID AS VARCHAR), CASE WHEN regexp_full_match(o.OrderDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+00:00)?)?')
            THEN try_cast(regexp_replace(o.OrderDate, '\+00:00$', '') AS TIMESTAMP) END,
         CAST(od.Quantity AS INTEGER) * CAST(od.UnitPrice AS DECIMAL(18,4))
  FROM goods_order_details od JOIN goods_orders o ON od.OrderID = o.OrderID
)
SELECT employee_id, CAST(year(ts) AS INTEGER) AS year, count(*) AS lines, CAST(sum(amount) AS DECIMAL(38,4)) AS revenue
FROM l WHERE employee_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2
