-- Music revenue and invoices per billing country as stored.
SELECT i.BillingCountry AS billing_country, count(DISTINCT i.InvoiceId) AS invoices,
       CAST(sum(CAST(il.Quantity AS INTEGER) * CAST(il.UnitPrice AS DECIMAL(18,4))) AS DECIMAL(38,4)) AS revenue
FROM music_invoice_line il JOIN music_invoice i ON il.InvoiceId = i.InvoiceId
GROUP BY 1
