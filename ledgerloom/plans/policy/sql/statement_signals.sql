-- uses: statement_clean_text, statement_mention_flags
WITH hits AS (
    SELECT doc_id, entry.category, len(string_split(lowered, lower(entry.term))) - 1 AS n
    FROM (
        SELECT doc_id, lower(cleaned_text) AS lowered,
               unnest((SELECT list(policy_terms) FROM policy_terms WHERE term <> '')) AS entry
        FROM statement_clean_text
    )
), counts AS (
    SELECT doc_id, cleaned_text, len(regexp_extract_all(cleaned_text, '[^ ]+')) AS word_count,
           coalesce(sum(n) FILTER (category = 'hawkish'), 0)::BIGINT AS hawk_count,
           coalesce(sum(n) FILTER (category = 'dovish'), 0)::BIGINT AS dove_count,
           coalesce(sum(n) FILTER (category = 'uncertainty'), 0)::BIGINT AS uncertainty_count
    FROM statement_clean_text LEFT JOIN hits USING (doc_id)
    GROUP BY doc_id, cleaned_text
), scores AS (
    SELECT *, round_even(1e6 * hawk_count / greatest(word_count, 1), 0) / 1e4 AS hawk_norm,
           round_even(1e6 * dove_count / greatest(word_count, 1), 0) / 1e4 AS dove_norm,
           round_even(1e6 * (hawk_count - dove_count) / greatest(word_count, 1), 0) / 1e4 AS net_hawk_score
    FROM counts
)
SELECT * EXCLUDE (text),
       CASE WHEN net_hawk_score > 0.5 THEN 'Hawkish' WHEN net_hawk_score < -0.5 THEN 'Dovish' ELSE 'Neutral' END
           AS stance
FROM statements JOIN scores USING (doc_id) JOIN statement_mention_flags USING (doc_id)
