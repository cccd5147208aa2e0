-- uses: cycle_phases
WITH islands AS (
    SELECT ticker, cycle_phase, min(bar_date) AS start_date, max(bar_date) AS last_date, count(*) AS n_bars
    FROM (
        SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY bar_date)
                  - row_number() OVER (PARTITION BY ticker, cycle_phase ORDER BY bar_date) AS island
        FROM cycle_phases
    )
    GROUP BY ticker, cycle_phase, island
)
SELECT ticker, start_date,
       coalesce(lead(start_date) OVER (PARTITION BY ticker ORDER BY start_date), last_date) AS end_date,
       cycle_phase, n_bars
FROM islands
