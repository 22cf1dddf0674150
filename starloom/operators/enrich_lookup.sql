-- Tracks with the name of their genre, NULL when the genre is unknown.
SELECT t.TrackId, t.Name, t.GenreId, t.Composer, g.Name AS GenreName
FROM music_track t LEFT JOIN music_genre g ON t.GenreId = g.GenreId
