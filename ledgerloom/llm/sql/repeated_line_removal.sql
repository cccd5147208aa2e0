WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), filled AS (
    SELECT *, lag(place) OVER (PARTITION BY doc_id ORDER BY place) AS last_place
    FROM lines WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), repeats AS (
    SELECT doc_id, place, last_place FROM filled
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY doc_id, place) > 1
), covered AS (
    SELECT doc_id, place, last_place,
           coalesce(last_place = lag(place) OVER (PARTITION BY doc_id ORDER BY place), false) AS continues
    FROM repeats
), removed AS (
    SELECT doc_id, unnest(generate_series(if(continues, last_place + 1, place), place)) AS place, continues FROM covered
)
SELECT doc_id, count(*) AS n_lines, count(continues) AS n_removed, count(*) FILTER (NOT continues) AS n_runs,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (continues IS NULL), '')) AS kept_sha256
FROM lines LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
