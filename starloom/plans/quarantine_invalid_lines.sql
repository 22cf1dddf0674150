-- Goods order lines held back, each with the first reason that applies.
WITH t AS (
  SELECT od.*,
         CASE WHEN NOT EXISTS (SELECT 1 FROM goods_orders o WHERE o.OrderID = od.OrderID) THEN 'missing_header'
              WHEN Quantity IS NULL THEN 'null_quantity'
              WHEN Quantity <= 0 THEN 'nonpositive_quantity'
              WHEN UnitPrice IS NULL THEN 'null_price' END AS reason
  FROM goods_order_details od
)
SELECT OrderID, ProductID, UnitPrice, Quantity, Discount, reason FROM t WHERE reason IS NOT NULL
