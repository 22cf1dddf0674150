-- Calendar parts of each parsed order date (ISO week and ISO weekday).
WITH parsed AS (
  SELECT OrderID,
         CASE WHEN regexp_full_match(OrderDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+00:00)?)?')
              THEN try_cast(regexp_replace(OrderDate, '\+00:00$', '') AS TIMESTAMP) END AS ts
  FROM goods_orders
)
SELECT OrderID,
       CAST(ts AS DATE) AS date,
       CAST(year(ts) AS INTEGER) AS year,
       CAST(quarter(ts) AS INTEGER) AS quarter,
       CAST(month(ts) AS INTEGER) AS month,
       CAST(week(ts) AS INTEGER) AS week,
       CAST(day(ts) AS INTEGER) AS day,
       CAST(isodow(ts) AS INTEGER) AS dayofweek
FROM parsed
