-- One row per cleaned account and column.
-- uses: accounts_clean
SELECT id, column_name, value
FROM (SELECT id, COLUMNS(* EXCLUDE (id))::DOUBLE FROM accounts_clean)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (id))))
