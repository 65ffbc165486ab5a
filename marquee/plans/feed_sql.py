"""The cleaned feed relations written as DuckDB SQL.

Each query module states its result once more as SQL over the four line
tables (``title_basics``, ``title_compact``, ``title_actors``,
``title_crew``, registered as views).  The tests run that SQL in DuckDB and
compare it with the Spark result, so the two must agree on the same rules:
fields split at the separator with trailing empty fields dropped, ``\\N`` as
null, headers by their first field, years as ASCII integers, and the latest
line per title id.

``FEED_RELATIONS_SQL`` is a ``WITH`` prelude; a query appends its final
``SELECT`` to it.
"""

FEED_RELATIONS_SQL = r"""
WITH
basics_f AS (
  SELECT line_pos, line_text,
         CASE WHEN rtrim(line_text, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line_text, chr(9)), chr(9)) END AS f
  FROM title_basics),
compact_f AS (
  SELECT line_pos, line_text,
         CASE WHEN rtrim(line_text, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line_text, chr(9)), chr(9)) END AS f
  FROM title_compact),
actors_f AS (
  SELECT line_pos, line_text,
         CASE WHEN rtrim(line_text, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line_text, ','), ',') END AS f
  FROM title_actors),
crew_f AS (
  SELECT line_pos, line_text,
         CASE WHEN rtrim(line_text, chr(9)) = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line_text, chr(9)), chr(9)) END AS f
  FROM title_crew),
scan_titles AS (
  SELECT line_pos, f[1] AS title_id, f[2] AS title_type, f[3] AS primary_title,
         f[4] AS original_title, f[5] AS is_adult, f[6] AS start_year, f[7] AS end_year,
         f[8] AS runtime_minutes, f[9] AS genres
  FROM basics_f WHERE len(f) >= 9),
scan_compact AS (
  SELECT line_pos, f[1] AS title_id, f[2] AS title_type, f[3] AS title,
         f[4] AS start_year, f[5] AS genres
  FROM compact_f WHERE len(f) = 5),
scan_credits AS (
  SELECT line_pos, f[1] AS title_id, f[2] AS actor_id, f[3] AS actor_name
  FROM actors_f WHERE len(f) >= 3),
scan_credits_exact AS (
  SELECT line_pos, f[1] AS title_id, f[2] AS actor_id, f[3] AS actor_name
  FROM actors_f WHERE len(f) = 3),
scan_crew AS (
  SELECT line_pos, f[1] AS title_id, f[2] AS directors
  FROM crew_f WHERE len(f) >= 2),
title_rows AS (
  SELECT line_pos,
         nullif(title_id, chr(92) || 'N') AS title_id,
         nullif(title_type, chr(92) || 'N') AS title_type,
         nullif(primary_title, chr(92) || 'N') AS primary_title,
         nullif(original_title, chr(92) || 'N') AS original_title,
         nullif(is_adult, chr(92) || 'N') AS is_adult,
         nullif(start_year, chr(92) || 'N') AS start_year,
         nullif(end_year, chr(92) || 'N') AS end_year,
         nullif(runtime_minutes, chr(92) || 'N') AS runtime_minutes,
         nullif(genres, chr(92) || 'N') AS genres
  FROM scan_titles WHERE title_id <> 'tconst'),
compact_rows AS (
  SELECT line_pos,
         nullif(title_id, chr(92) || 'N') AS title_id,
         nullif(title_type, chr(92) || 'N') AS title_type,
         nullif(title, chr(92) || 'N') AS title,
         nullif(start_year, chr(92) || 'N') AS start_year,
         nullif(genres, chr(92) || 'N') AS genres
  FROM scan_compact WHERE title_id <> 'tconst'),
credit_rows AS (
  SELECT line_pos,
         nullif(title_id, chr(92) || 'N') AS title_id,
         nullif(actor_id, chr(92) || 'N') AS actor_id,
         nullif(actor_name, chr(92) || 'N') AS actor_name
  FROM scan_credits),
crew_rows AS (
  SELECT line_pos,
         nullif(title_id, chr(92) || 'N') AS title_id,
         nullif(directors, chr(92) || 'N') AS directors
  FROM scan_crew WHERE title_id <> 'tconst'),
clean_credits AS (
  SELECT * FROM credit_rows
  WHERE title_id IS NOT NULL AND actor_id IS NOT NULL AND actor_name IS NOT NULL),
clean_crew AS (
  SELECT * FROM crew_rows WHERE title_id IS NOT NULL AND directors IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY line_pos DESC) = 1),
clean_crew_ids AS (
  SELECT DISTINCT title_id, d AS director_id
  FROM (SELECT title_id, unnest(list_filter(string_split(directors, ','), lambda x: x <> '')) AS d
        FROM clean_crew)),
typed_titles AS (
  SELECT line_pos, title_id, title_type, original_title,
         CAST(start_year AS INTEGER) AS start_year, genres
  FROM title_rows
  WHERE title_id IS NOT NULL AND title_type IS NOT NULL AND original_title IS NOT NULL
    AND start_year IS NOT NULL AND genres IS NOT NULL
    AND regexp_full_match(start_year, '[+-]?[0-9]+')
    AND TRY_CAST(start_year AS INTEGER) IS NOT NULL),
all_titles AS (
  SELECT * FROM typed_titles
  QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY line_pos DESC) = 1),
all_movies AS (
  SELECT * FROM typed_titles WHERE title_type = 'movie'
  QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY line_pos DESC) = 1),
eligible AS (
  SELECT * FROM typed_titles
  WHERE title_type = 'movie' AND start_year BETWEEN 1931 AND 1940
  QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY line_pos DESC) = 1),
actor_pairs AS (
  SELECT DISTINCT nullif(title_id, chr(92) || 'N') AS title_id, nullif(actor_id, chr(92) || 'N') AS actor_id
  FROM scan_credits_exact
  WHERE nullif(title_id, chr(92) || 'N') IS NOT NULL AND nullif(actor_id, chr(92) || 'N') IS NOT NULL),
all_director_pairs AS (
  SELECT DISTINCT title_id, d AS director_id
  FROM (SELECT title_id,
               unnest(list_filter(string_split(directors, ','),
                                  lambda x: x <> '' AND trim(x) <> chr(92) || 'N')) AS d
        FROM crew_rows WHERE title_id IS NOT NULL AND directors IS NOT NULL)),
acting_director_pairs AS (
  SELECT title_id, actor_id FROM actor_pairs
  INTERSECT
  SELECT title_id, director_id FROM all_director_pairs),
compact_eligible AS (
  SELECT title_id, title, split_part(genres, ',', 1) AS genre,
         CAST(CAST(start_year AS INTEGER) AS VARCHAR) AS year
  FROM compact_rows
  WHERE title_type = 'movie' AND regexp_full_match(start_year, '[+-]?[0-9]+')
    AND TRY_CAST(start_year AS INTEGER) BETWEEN 1931 AND 1940
  QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY line_pos DESC) = 1),
self_directed AS (
  SELECT DISTINCT e.title_id, e.title_type, e.original_title, e.start_year, e.genres,
         c.actor_id, c.actor_name
  FROM eligible e
  JOIN clean_crew_ids w ON w.title_id = e.title_id
  JOIN clean_credits c ON c.title_id = e.title_id AND c.actor_id = w.director_id),
actor_director_credits AS (
  SELECT p.title_id, coalesce(t.title, '') AS title, d.directors, p.actor_id,
         coalesce(t.genre, '') AS genre, coalesce(t.year, '') AS year
  FROM acting_director_pairs p
  JOIN (SELECT title_id, array_to_string(list_sort(list(director_id)), ' ') AS directors
        FROM all_director_pairs GROUP BY title_id) d ON d.title_id = p.title_id
  LEFT JOIN compact_eligible t ON t.title_id = p.title_id)
"""
