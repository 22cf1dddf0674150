-- Genres keyed 1..G, then categories keyed from G+1, each append in (code, label) order.
WITH g AS (SELECT GenreId AS code, Name AS label FROM music_genre),
     c AS (SELECT CategoryID AS code, CategoryName AS label FROM goods_categories)
SELECT CAST(row_number() OVER (ORDER BY code NULLS FIRST, label NULLS FIRST) AS BIGINT) AS k, code, label FROM g
UNION ALL
SELECT CAST((SELECT count(*) FROM g) + row_number() OVER (ORDER BY code NULLS FIRST, label NULLS FIRST) AS BIGINT),
       code, label FROM c
