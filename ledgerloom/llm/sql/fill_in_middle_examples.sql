WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(coalesce(text, ''), '[A-Za-z]+|[^A-Za-z]') AS units,
           list_transform([1, 9, 17, 25], lambda i: ('0x' || substr(sha256('1:' || doc_id), i, 8))::BIGINT) AS draws
    FROM documents
), cut AS (
    SELECT *, len(units) AS n, list_sort([draws[1] % (n + 1), draws[2] % (n + 1)]) AS cuts FROM drawn
), parts AS (
    SELECT doc_id, whole, n,
           coalesce(array_to_string(units[1:cuts[1]], ''), '') AS head,
           coalesce(array_to_string(units[cuts[1] + 1:cuts[2]], ''), '') AS middle,
           coalesce(array_to_string(units[cuts[2] + 1:n], ''), '') AS tail,
           CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR draws[3] % 100 >= 90 THEN 'plain'
                WHEN draws[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM cut
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(head)) AS prefix_chars, if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM parts
