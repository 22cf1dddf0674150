-- Goods revenue and units per product category, unknown categories included.
SELECT p.CategoryID AS categorykey, c.CategoryName AS categoryname, count(*) AS lines,
       CAST(sum(od.Quantity) AS BIGINT) AS quantity,
       CAST(sum(CAST(od.Quantity AS INTEGER) * CAST(od.UnitPrice AS DECIMAL(18,4))) AS DECIMAL(38,4)) AS revenue
FROM goods_order_details od JOIN goods_orders o ON od.OrderID = o.OrderID
LEFT JOIN goods_products p ON p.ProductID = od.ProductID
LEFT JOIN goods_categories c ON c.CategoryID = p.CategoryID
GROUP BY 1, 2
