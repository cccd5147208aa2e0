WITH texts AS (
    SELECT doc_id, encode(coalesce(text, '')) AS content FROM documents
), bytes AS (
    SELECT doc_id, unnest(range(1, octet_length(content) + 1)) AS place,
           unnest(list_transform(range(1, octet_length(content) + 1), lambda i: content[i:i + 199])) AS onward
    FROM texts
), starts AS (
    SELECT doc_id, place, hex(onward[1:1]) AS digits,
           octet_length(onward) = 200
               AND onward IN (SELECT onward FROM bytes GROUP BY onward HAVING count(*) > 1) AS repeats
    FROM bytes
), covered AS (
    SELECT *,
           coalesce(max(place) FILTER (repeats) OVER (PARTITION BY doc_id ORDER BY place) > place - 200, false) AS goes
    FROM starts
), runs AS (
    SELECT *, goes AND NOT lag(goes, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (goes) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(digits, '' ORDER BY place) FILTER (NOT goes), ''))) AS kept_sha256
FROM texts LEFT JOIN runs USING (doc_id)
GROUP BY doc_id
