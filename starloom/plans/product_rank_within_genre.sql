-- Tracks ranked by revenue within their genre; ties share a rank.
WITH per AS (
  SELECT t.TrackId AS trackid, t.GenreId AS genreid,
         sum(CAST(il.Quantity AS INTEGER) * CAST(il.UnitPrice AS DECIMAL(18,4))) AS revenue
  FROM music_invoice_line il JOIN music_invoice i ON il.InvoiceId = i.InvoiceId
  JOIN music_track t ON t.TrackId = il.TrackId
  GROUP BY 1, 2 HAVING sum(CAST(il.Quantity AS INTEGER) * CAST(il.UnitPrice AS DECIMAL(18,4))) IS NOT NULL
)
SELECT genreid, trackid, CAST(revenue AS DECIMAL(38,4)) AS revenue,
       CAST(rank() OVER (PARTITION BY genreid ORDER BY revenue DESC) AS INTEGER) AS rank
FROM per
