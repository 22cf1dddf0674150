-- Invoices whose stated total disagrees with the sum of their lines.
WITH per AS (
  SELECT InvoiceId, count(*) AS line_count,
         CAST(sum(CAST(Quantity AS INTEGER) * CAST(UnitPrice AS DECIMAL(18,4))) AS DECIMAL(38,4)) AS line_total
  FROM music_invoice_line GROUP BY 1
)
SELECT i.InvoiceId, i.Total AS stated_total, p.line_total, CAST(coalesce(p.line_count, 0) AS BIGINT) AS line_count
FROM music_invoice i LEFT JOIN per p ON p.InvoiceId = i.InvoiceId
WHERE i.Total IS NULL OR p.line_total IS NULL OR CAST(round(i.Total, 2) AS DECIMAL(38,4)) <> p.line_total
