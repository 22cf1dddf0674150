-- Employees of both stores on shared columns, duplicates kept.
SELECT 'CHN_' || CAST(EmployeeId AS VARCHAR) AS employee_id, FirstName AS firstname, LastName AS lastname,
       Title AS title, Country AS country, 'CHN' AS source_code
FROM music_employee
UNION ALL
SELECT 'NWD_' || CAST(EmployeeID AS VARCHAR), FirstName, LastName, Title, Country, 'NWD'
FROM goods_employees
