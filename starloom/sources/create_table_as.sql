-- The genre table recreated from the music genres.
SELECT GenreId AS genreid, Name AS name FROM music_genre
