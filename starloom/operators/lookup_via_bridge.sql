-- Invoices with the employee key of their customer's support rep.
-- Employee ids are unique, so an employee's key is the position of its id.
WITH staff AS (
  SELECT employee_id, row_number() OVER (ORDER BY employee_id) AS employeekey
  FROM (
    SELECT concat('CHN_', EmployeeId) AS employee_id FROM music_employee
    UNION ALL
    SELECT concat('NWD_', EmployeeID) FROM goods_employees
  )
)
SELECT InvoiceId, invoice.CustomerId, SupportRepId, employeekey, employee_id
FROM music_invoice AS invoice
LEFT JOIN music_customer AS customer ON customer.CustomerId = invoice.CustomerId
LEFT JOIN staff ON employee_id = 'CHN_' || SupportRepId
