-- Invoices with lines and their revenue per calendar day of the parsed invoice date.
WITH t AS (
  SELECT InvoiceId, sum(CAST(Quantity AS INTEGER) * CAST(UnitPrice AS DECIMAL(18,4))) AS amount
  FROM music_invoice_line GROUP BY 1
),
i AS (SELECT InvoiceId, CAST(CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+00:00)?)?')
            THEN try_cast(regexp_replace(InvoiceDate, '\+00:00$', '') AS TIMESTAMP) END AS DATE) AS day FROM music_invoice)
SELECT i.day, count(*) AS invoices, CAST(sum(t.amount) AS DECIMAL(38,4)) AS revenue
FROM i JOIN t ON t.InvoiceId = i.InvoiceId
WHERE i.day IS NOT NULL
GROUP BY 1
