-- Music tracks cast to the declared track schema (all values fit).
SELECT TrackId AS trackid, Name AS name, CAST(GenreId AS INTEGER) AS genreid,
       Composer AS composer, CAST(UnitPrice AS DECIMAL(18,4)) AS unitprice,
       CAST(Milliseconds AS INTEGER) AS milliseconds
FROM music_track
