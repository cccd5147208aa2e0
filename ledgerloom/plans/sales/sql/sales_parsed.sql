-- Typed till rows. copy_no numbers the copies of one raw row from 1.
WITH numbers AS (
    SELECT *, row_number() OVER (PARTITION BY cafe_transactions) AS copy_no,
           list_transform([quantity, unit_price, total], lambda text:
               CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
                     AND length(ltrim(split_part(trim(text, ' '), '.', 1), '+-0')) <= 15
                    THEN TRY_CAST(trim(text, ' ') AS DOUBLE) END) AS amounts
    FROM cafe_transactions
)
SELECT CASE WHEN regexp_full_match(txn_id[5:], '[0-9]{1,18}') THEN TRY_CAST(txn_id[5:] AS BIGINT) END AS txn_id,
       nullif(item, '') AS item,
       CASE WHEN NOT regexp_matches(quantity, '\..*[1-9]') THEN amounts[1]::BIGINT END AS quantity,
       amounts[2] AS unit_price,
       amounts[3] AS total,
       nullif(payment_method, '') AS payment_method,
       nullif(location, '') AS location,
       CASE WHEN regexp_full_match(txn_date, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') AND trim(txn_date, ' ') >= '0001'
            THEN TRY_CAST(trim(txn_date, ' ') AS DATE) END AS txn_date,
       customer_id,
       copy_no
FROM numbers
