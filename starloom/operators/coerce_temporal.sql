-- Goods orders with their three date columns parsed; unparseable text gives NULL.
SELECT OrderID, CustomerID, EmployeeID,
       CASE WHEN regexp_full_match(OrderDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+00:00)?)?')
            THEN try_cast(regexp_replace(OrderDate, '\+00:00$', '') AS TIMESTAMP) END AS OrderDate,
       CASE WHEN regexp_full_match(RequiredDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+00:00)?)?')
            THEN try_cast(regexp_replace(RequiredDate, '\+00:00$', '') AS TIMESTAMP) END AS RequiredDate,
       CASE WHEN regexp_full_match(ShippedDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+00:00)?)?')
            THEN try_cast(regexp_replace(ShippedDate, '\+00:00$', '') AS TIMESTAMP) END AS ShippedDate,
       ShipVia, Freight, ShipName, ShipAddress, ShipCity, ShipRegion, ShipPostalCode, ShipCountry
FROM goods_orders
