-- Freight per ship country and shipper over distinct order rows.
WITH o AS (SELECT DISTINCT * FROM goods_orders)
SELECT ShipCountry AS ship_country, ShipVia AS ship_via, count(*) AS orders,
       CAST(sum(Freight) AS DOUBLE) AS total_freight, CAST(avg(Freight) AS DOUBLE) AS avg_freight
FROM o GROUP BY 1, 2
