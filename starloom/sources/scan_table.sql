-- Every order-detail row, repeats included.
SELECT OrderID, ProductID, UnitPrice, Quantity, Discount FROM goods_order_details
