-- Each distinct order-detail row once, as the de-duplicated stream holds it.
SELECT DISTINCT OrderID, ProductID, UnitPrice, Quantity, Discount
FROM goods_order_details
