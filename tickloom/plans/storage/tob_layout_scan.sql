-- uses: hourly_quotes
SELECT *, strftime(ts, '%Y-%m-%d') AS date, 'hourly' AS layout
FROM hourly_quotes
UNION ALL
SELECT exchange, symbol, ts, NULL, bid, ask, bid_qty, ask_qty, strftime(ts, '%Y-%m-%d'), 'flat'
FROM tob_flat AS f
WHERE NOT EXISTS (
    SELECT 1 FROM hourly_quotes AS h
    WHERE h.exchange = f.exchange AND h.symbol = f.symbol AND h.ts::DATE = f.ts::DATE
)
