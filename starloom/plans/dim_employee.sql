-- Employee dimension: both stores' employees with prefixed ids and parsed hire dates.
-- Text over a declared length is an error.
WITH e AS (
  SELECT 'CHN_' || CAST(EmployeeId AS VARCHAR) AS employee_id, FirstName AS firstname, LastName AS lastname,
         Title AS title, HireDate AS hiretext, Country AS country
  FROM music_employee
  UNION ALL
  SELECT 'NWD_' || CAST(EmployeeID AS VARCHAR), FirstName, LastName, Title, HireDate, Country
  FROM goods_employees
), p AS (
  SELECT employee_id, firstname, lastname, title,
         CASE WHEN regexp_full_match(hiretext, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+00:00)?)?')
              THEN try_cast(regexp_replace(hiretext, '\+00:00$', '') AS TIMESTAMP) END AS hiredate,
         country
  FROM e
)
SELECT CAST(row_number() OVER (ORDER BY employee_id NULLS FIRST, firstname NULLS FIRST, lastname NULLS FIRST,
            title NULLS FIRST, hiredate NULLS FIRST, country NULLS FIRST) AS BIGINT) AS employeekey,
       CASE WHEN length(employee_id) > 100 OR length(firstname) > 255 OR length(lastname) > 255 OR length(title) > 255 OR length(country) > 100 THEN error('value longer than its declared length') ELSE employee_id END AS employee_id, firstname, lastname, title, hiredate, country
FROM p
