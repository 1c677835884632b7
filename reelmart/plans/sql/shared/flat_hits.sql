-- The found answers as metadata columns.
SELECT response_id, requested_at, requested_title,
    body ->> 'Title' AS title, body ->> 'Year' AS year, body ->> 'Rated' AS rated,
    body ->> 'Released' AS released, body ->> 'Runtime' AS runtime, body ->> 'Genre' AS genre,
    body ->> 'Director' AS director, body ->> 'Writer' AS writer, body ->> 'Actors' AS actors,
    body ->> 'Plot' AS plot, body ->> 'Language' AS language, body ->> 'Country' AS country,
    body ->> 'Awards' AS awards, body ->> 'Poster' AS poster,
    coalesce(nullif(imdb, ''), body ->> 'imdbRating') AS imdb_rating, rotten_tomatoes, metacritic,
    body ->> 'Metascore' AS metascore, body ->> 'imdbVotes' AS imdb_votes,
    body ->> 'imdbID' AS imdb_id, body ->> 'BoxOffice' AS box_office,
    body ->> 'Production' AS production, body ->> 'Website' AS website
FROM labelled_answers
LEFT JOIN answer_ratings USING (response_id)
WHERE outcome = 'found'
