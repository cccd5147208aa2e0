WITH cells AS (
    SELECT unnest(['txn_id', 'item', 'quantity', 'unit_price', 'total', 'payment_method', 'location', 'txn_date'])
               AS column_name,
           unnest([txn_id, item, quantity, unit_price, total, payment_method, location, txn_date]) AS text
    FROM cafe_transactions
), counts AS (
    SELECT column_name, nullif(text, '') AS value, count(*) AS n, count(nullif(text, '')) AS filled
    FROM cells
    GROUP BY ALL
)
SELECT column_name, sum(n)::BIGINT AS n_rows, sum(filled)::BIGINT AS n_filled,
       coalesce(sum(n) FILTER (value IN ('ERROR', 'UNKNOWN')), 0)::BIGINT AS n_placeholders,
       count(value) AS n_distinct, first(value ORDER BY filled DESC, value) AS top_value, max(filled) AS top_count
FROM counts
GROUP BY column_name
