SELECT ticker, bar_date,
       if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high, if(isnan(low), NULL, low) AS low,
       if(isnan(close), NULL, close) AS close, if(isnan(volume), NULL, volume) AS volume,
       fetched_at, min(fetched_at) OVER (PARTITION BY ticker, bar_date) AS first_fetched_at
FROM price_bars
QUALIFY row_number() OVER (PARTITION BY ticker, bar_date ORDER BY fetched_at DESC) = 1
