-- Customer codes that are NULL or held by more than one row.
SELECT CustomerID AS key_value, count(*) AS row_count
FROM goods_customers
GROUP BY CustomerID
HAVING count(*) > 1 OR CustomerID IS NULL
