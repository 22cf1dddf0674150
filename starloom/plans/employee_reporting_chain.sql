-- Top of every employee's management chain, its depth and whether it broke.
WITH RECURSIVE e AS (
  SELECT 'CHN' AS src, EmployeeId AS id, ReportsTo AS boss FROM music_employee
  UNION ALL SELECT 'NWD', EmployeeID, ReportsTo FROM goods_employees
),
walk AS (
  SELECT src, id AS start, id AS cur, boss, 0 AS depth, [id] AS path FROM e
  UNION ALL
  SELECT w.src, w.start, p.id, p.boss, w.depth + 1, list_append(w.path, p.id)
  FROM walk w JOIN e p ON p.src = w.src AND p.id = w.boss
  WHERE NOT list_contains(w.path, p.id)
),
ends AS (
  SELECT w.*, (w.boss IS NOT NULL) AS broken,
         row_number() OVER (PARTITION BY w.src, w.start ORDER BY w.depth DESC) AS rn
  FROM walk w
)
SELECT src || '_' || CAST(start AS VARCHAR) AS employee_id, src || '_' || CAST(cur AS VARCHAR) AS top_id,
       CAST(depth AS INTEGER) AS depth, broken
FROM ends WHERE rn = 1
