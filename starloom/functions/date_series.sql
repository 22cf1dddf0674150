-- Every day from the first to the last parsed sale date.
WITH ts AS (
  SELECT CASE WHEN regexp_full_match(i.InvoiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+00:00)?)?')
            THEN try_cast(regexp_replace(i.InvoiceDate, '\+00:00$', '') AS TIMESTAMP) END AS t FROM music_invoice_line il JOIN music_invoice i ON il.InvoiceId = i.InvoiceId
  UNION ALL
  SELECT CASE WHEN regexp_full_match(o.OrderDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+00:00)?)?')
            THEN try_cast(regexp_replace(o.OrderDate, '\+00:00$', '') AS TIMESTAMP) END FROM goods_order_details od JOIN goods_orders o ON od.OrderID = o.OrderID
),
b AS (SELECT CAST(min(t) AS DATE) AS lo, CAST(max(t) AS DATE) AS hi FROM ts),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS datum FROM b)
SELECT datum FROM days
