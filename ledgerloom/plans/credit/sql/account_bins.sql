-- Each cleaned account's bin in every column, cut at the deciles of the labelled accounts; -1 holds missing values.
-- uses: accounts_clean, account_cells
WITH cells AS (
    SELECT column_name AS feature, value, label
    FROM account_cells JOIN accounts_clean USING (id)
    WHERE column_name != 'label'
), sorted AS (
    SELECT feature, list(value ORDER BY value) AS ascending, list(DISTINCT value ORDER BY value DESC)[2] AS runner_up
    FROM cells
    WHERE label IN (0, 1) AND value IS NOT NULL
    GROUP BY feature
), deciles AS (
    SELECT feature, list_sort(list(DISTINCT least(ascending[(k * len(ascending) - 1) // 10 + 1], runner_up))) AS cuts
    FROM sorted, range(1, 10) AS tenths(k)
    GROUP BY feature
)
SELECT feature, label,
       if(value IS NULL, -1, coalesce(len(list_filter(cuts, lambda cut: cut < value)), 0))::INT AS bin,
       list_max(list_filter(cuts, lambda cut: cut < value)) AS above,
       list_min(list_filter(cuts, lambda cut: cut >= value)) AS up_to
FROM cells LEFT JOIN deciles USING (feature)
