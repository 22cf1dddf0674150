-- Music revenue and units per genre of the line's track, unknown genres included.
SELECT t.GenreId AS genrekey, g.Name AS genrename, count(*) AS lines, CAST(sum(il.Quantity) AS BIGINT) AS quantity,
       CAST(sum(CAST(il.Quantity AS INTEGER) * CAST(il.UnitPrice AS DECIMAL(18,4))) AS DECIMAL(38,4)) AS revenue
FROM music_invoice_line il JOIN music_invoice i ON il.InvoiceId = i.InvoiceId
LEFT JOIN music_track t ON t.TrackId = il.TrackId
LEFT JOIN music_genre g ON g.GenreId = t.GenreId
GROUP BY 1, 2
