-- Goods revenue of each employee and of everyone reporting to it.
WITH RECURSIVE own AS (
  SELECT o.EmployeeID AS id, sum(CAST(od.Quantity AS INTEGER) * CAST(od.UnitPrice AS DECIMAL(18,4))) AS revenue
  FROM goods_order_details od JOIN goods_orders o ON od.OrderID = o.OrderID GROUP BY 1
),
emp AS (SELECT e.EmployeeID AS id, e.ReportsTo AS boss, coalesce(o.revenue, 0) AS own FROM goods_employees e LEFT JOIN own o ON o.id = e.EmployeeID),
up AS (
  SELECT id AS d, id AS a, [id] AS path FROM emp
  UNION ALL
  SELECT u.d, b.id, list_append(u.path, b.id)
  FROM up u JOIN emp x ON x.id = u.a JOIN emp b ON b.id = x.boss
  WHERE NOT list_contains(u.path, b.id)
),
pairs AS (SELECT DISTINCT d, a FROM up)
SELECT e.id AS employee_id, CAST(e.own AS DECIMAL(38,4)) AS own_revenue,
       CAST(sum(x.own) AS DECIMAL(38,4)) AS team_revenue, count(*) AS team_size
FROM emp e JOIN pairs p ON p.a = e.id JOIN emp x ON x.id = p.d
GROUP BY e.id, e.own
