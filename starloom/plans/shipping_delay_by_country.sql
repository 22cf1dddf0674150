-- Days from order to shipment per ship country for shipped orders.
WITH o AS (SELECT DISTINCT * FROM goods_orders),
d AS (SELECT ShipCountry, CAST(CASE WHEN regexp_full_match(OrderDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+00:00)?)?')
            THEN try_cast(regexp_replace(OrderDate, '\+00:00$', '') AS TIMESTAMP) END AS DATE) AS od, CAST(CASE WHEN regexp_full_match(ShippedDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+00:00)?)?')
            THEN try_cast(regexp_replace(ShippedDate, '\+00:00$', '') AS TIMESTAMP) END AS DATE) AS sd FROM o)
SELECT ShipCountry AS ship_country, count(*) AS orders, avg(CAST(date_diff('day', od, sd) AS DOUBLE)) AS avg_delay_days,
       CAST(max(date_diff('day', od, sd)) AS INTEGER) AS max_delay_days
FROM d WHERE od IS NOT NULL AND sd IS NOT NULL GROUP BY 1
