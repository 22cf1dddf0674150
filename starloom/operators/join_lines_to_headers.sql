-- Order details paired with every order row of the same id.
SELECT d.OrderID, d.ProductID, d.Quantity, d.UnitPrice, o.CustomerID, o.EmployeeID, o.OrderDate
FROM goods_order_details d JOIN goods_orders o ON d.OrderID = o.OrderID
