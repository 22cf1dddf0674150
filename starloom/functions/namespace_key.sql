-- Source-prefixed ids of each goods order: NWD_ plus the id as stored.
SELECT OrderID,
       'NWD_' || CustomerID AS customer_id,
       'NWD_' || CAST(EmployeeID AS VARCHAR) AS employee_id
FROM goods_orders
