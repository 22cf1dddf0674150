-- Orders shipped after their required date, or not shipped.
WITH o AS (SELECT DISTINCT OrderID, RequiredDate, ShippedDate FROM goods_orders),
d AS (SELECT OrderID, ShippedDate AS txt, CASE WHEN regexp_full_match(RequiredDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+00:00)?)?')
            THEN try_cast(regexp_replace(RequiredDate, '\+00:00$', '') AS TIMESTAMP) END AS required_date, CASE WHEN regexp_full_match(ShippedDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+00:00)?)?')
            THEN try_cast(regexp_replace(ShippedDate, '\+00:00$', '') AS TIMESTAMP) END AS shipped_date FROM o)
SELECT OrderID, required_date, shipped_date,
       CASE WHEN shipped_date IS NOT NULL AND shipped_date > required_date THEN 'late' ELSE 'unshipped' END AS status
FROM d
WHERE required_date IS NOT NULL AND ((shipped_date IS NOT NULL AND shipped_date > required_date) OR txt IS NULL)
