-- Customers and revenue handled by each music support rep.
WITH per_customer AS (
  SELECT i.CustomerId, sum(CAST(il.Quantity AS INTEGER) * CAST(il.UnitPrice AS DECIMAL(18,4))) AS revenue
  FROM music_invoice_line il JOIN music_invoice i ON il.InvoiceId = i.InvoiceId GROUP BY 1
)
SELECT c.SupportRepId AS support_rep_id,
       coalesce(bool_or(EXISTS (SELECT 1 FROM music_employee e WHERE e.EmployeeId = c.SupportRepId)), false) AS rep_known,
       count(*) AS customers, CAST(sum(p.revenue) AS DECIMAL(38,4)) AS revenue
FROM music_customer c LEFT JOIN per_customer p ON p.CustomerId = c.CustomerId
GROUP BY 1
