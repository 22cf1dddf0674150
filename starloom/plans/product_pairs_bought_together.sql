-- Product pairs that share at least two orders.
WITH b AS (SELECT DISTINCT OrderID, ProductID FROM goods_order_details WHERE OrderID IS NOT NULL AND ProductID IS NOT NULL)
SELECT a.ProductID AS product_a, c.ProductID AS product_b, count(*) AS orders
FROM b a JOIN b c ON a.OrderID = c.OrderID AND a.ProductID < c.ProductID
GROUP BY 1, 2 HAVING count(*) >= 2
