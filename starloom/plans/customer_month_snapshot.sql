-- Every customer's months from its first purchase to 2026-12, quiet ones included.
WITH headers AS (
  SELECT 'CHN_' || CAST(i.CustomerId AS VARCHAR) AS customer_id, i.InvoiceId AS header_id, i.InvoiceDate AS sold,
         CAST(CAST(il.Quantity AS INTEGER) * CAST(il.UnitPrice AS DECIMAL(18,4)) AS DECIMAL(29,4)) AS amount
  FROM music_invoice_line il JOIN music_invoice i USING (InvoiceId)
  UNION ALL
  SELECT 'NWD_' || o.CustomerID, o.OrderID, o.OrderDate,
         CAST(CAST(od.Quantity AS INTEGER) * CAST(od.UnitPrice AS DECIMAL(18,4)) AS DECIMAL(29,4))
  FROM goods_order_details od JOIN goods_orders o USING (OrderID)
), dated AS (
  SELECT customer_id, header_id, amount,
         CAST(date_trunc('month', CASE WHEN regexp_full_match(sold, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+00:00)?)?')
              THEN try_cast(regexp_replace(sold, '\+00:00$', '') AS TIMESTAMP) END) AS DATE) AS month
  FROM headers WHERE customer_id IS NOT NULL
), active AS (
  SELECT customer_id, month, count(DISTINCT header_id) AS purchases, coalesce(sum(amount), 0) AS revenue
  FROM dated WHERE month <= DATE '2026-12-01' GROUP BY ALL
), months AS (
  SELECT customer_id, CAST(unnest(generate_series(min(month), DATE '2026-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
  FROM active GROUP BY customer_id
), filled AS (
  SELECT m.customer_id, m.month, coalesce(a.purchases, 0) AS purchases, coalesce(a.revenue, 0) AS revenue,
         max(a.month) OVER (PARTITION BY m.customer_id ORDER BY m.month) AS latest
  FROM months m LEFT JOIN active a ON a.customer_id = m.customer_id AND a.month = m.month
)
SELECT customer_id, month, purchases, CAST(revenue AS DECIMAL(38,4)) AS revenue,
       CAST(sum(revenue) OVER (PARTITION BY customer_id ORDER BY month) AS DECIMAL(38,4)) AS revenue_to_date,
       CAST(date_diff('month', latest, month) AS INTEGER) AS quiet_months
FROM filled
