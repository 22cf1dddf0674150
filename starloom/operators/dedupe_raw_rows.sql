-- Each distinct order-detail row once.
SELECT DISTINCT OrderID, ProductID, UnitPrice, Quantity, Discount
FROM goods_order_details
