-- Sales lines per source whose date key is NULL or outside 2000-01-01 to 2030-12-31.
WITH lines AS (
  SELECT 'CHN' AS src, CASE WHEN regexp_full_match(i.InvoiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+00:00)?)?')
            THEN try_cast(regexp_replace(i.InvoiceDate, '\+00:00$', '') AS TIMESTAMP) END AS ts
  FROM music_invoice_line il JOIN music_invoice i ON il.InvoiceId = i.InvoiceId
  UNION ALL
  SELECT 'NWD', CASE WHEN regexp_full_match(o.OrderDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+00:00)?)?')
            THEN try_cast(regexp_replace(o.OrderDate, '\+00:00$', '') AS TIMESTAMP) END
  FROM goods_order_details od JOIN goods_orders o ON od.OrderID = o.OrderID
),
k AS (SELECT src, CAST(year(ts) * 10000 + month(ts) * 100 + day(ts) AS INTEGER) AS datekey FROM lines)
SELECT src AS sourcesystemkey, count(*) AS fact_rows,
       count(*) FILTER (WHERE datekey < 20000101) AS before_calendar,
       count(*) FILTER (WHERE datekey > 20301231) AS after_calendar,
       count(*) FILTER (WHERE datekey IS NULL) AS null_date
FROM k GROUP BY 1
