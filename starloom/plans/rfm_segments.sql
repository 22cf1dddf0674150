-- Recency, frequency and monetary scores 1..5 per customer within its source.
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
per AS (SELECT src, customer_id, sum(amount) AS monetary, count(DISTINCT header_id) AS frequency, max(ts) AS last_ts
        FROM lines WHERE customer_id IS NOT NULL GROUP BY 1, 2),
latest AS (SELECT src, max(ts) AS latest FROM lines WHERE customer_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1),
base AS (SELECT p.src, p.customer_id,
                CAST(date_diff('day', CAST(p.last_ts AS DATE), CAST(l.latest AS DATE)) AS INTEGER) AS recency_days,
                p.frequency, p.monetary
         FROM per p JOIN latest l USING (src) WHERE p.last_ts IS NOT NULL AND p.monetary IS NOT NULL)
SELECT src AS sourcesystemkey, customer_id, recency_days, frequency, CAST(monetary AS DECIMAL(38,4)) AS monetary,
       CAST(ntile(5) OVER (PARTITION BY src ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (PARTITION BY src ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (PARTITION BY src ORDER BY monetary, customer_id) AS INTEGER) AS m_score
FROM base
