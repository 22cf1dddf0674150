-- Integer yyyymmdd key of each invoice date; NULL when the text does not parse.
WITH parsed AS (
  SELECT InvoiceId,
         CASE WHEN regexp_full_match(InvoiceDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+00:00)?)?')
              THEN try_cast(regexp_replace(InvoiceDate, '\+00:00$', '') AS TIMESTAMP) END AS ts
  FROM music_invoice
)
SELECT InvoiceId, CAST(year(ts) * 10000 + month(ts) * 100 + day(ts) AS INTEGER) AS datekey
FROM parsed
