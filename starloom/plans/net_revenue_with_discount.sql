-- Goods revenue per year before and after line discounts.
WITH l AS (
  SELECT CASE WHEN regexp_full_match(o.OrderDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+00:00)?)?')
            THEN try_cast(regexp_replace(o.OrderDate, '\+00:00$', '') AS TIMESTAMP) END AS ts,
         CAST(od.Quantity AS INTEGER) * CAST(od.UnitPrice AS DECIMAL(18,4)) AS gross,
         CAST(od.Quantity AS INTEGER) * CAST(od.UnitPrice AS DECIMAL(18,4)) * (1 - CAST(od.Discount AS DECIMAL(5,4))) AS net
  FROM goods_order_details od JOIN goods_orders o ON od.OrderID = o.OrderID
)
SELECT CAST(year(ts) AS INTEGER) AS year, count(*) AS lines,
       CAST(round(sum(gross), 4) AS DECIMAL(38,4)) AS gross, CAST(round(sum(net), 4) AS DECIMAL(38,4)) AS net
FROM l WHERE ts IS NOT NULL GROUP BY 1
