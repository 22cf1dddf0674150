-- Order details with lower-cased column names.
SELECT OrderID AS orderid, ProductID AS productid, UnitPrice AS unitprice,
       Quantity AS quantity, Discount AS discount
FROM goods_order_details
