-- Exact gross value of each order line: quantity as int times price as decimal(18,4).
SELECT OrderID, ProductID,
       CAST(Quantity AS INTEGER) AS quantity,
       CAST(UnitPrice AS DECIMAL(18,4)) AS unitprice,
       CAST(CAST(Quantity AS INTEGER) * CAST(UnitPrice AS DECIMAL(18,4)) AS DECIMAL(29,4)) AS amount
FROM goods_order_details
