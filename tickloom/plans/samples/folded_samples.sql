-- The relation fold_input, samples with a column embargo, with its five purged folds.
WITH numbered AS (
    SELECT *, row_number() OVER series - 1 AS row_no, (ntile(5) OVER series)::INT AS fold,
           count(*) OVER (PARTITION BY exchange, symbol) AS n_samples
    FROM fold_input
    WINDOW series AS (PARTITION BY exchange, symbol ORDER BY ts)
),
blocks AS (
    SELECT exchange, symbol, fold, min(row_no) AS first_row, max(row_no) AS last_row
    FROM numbered
    GROUP BY ALL
),
trains AS (
    SELECT exchange, symbol, row_no, blocks.fold
    FROM numbered JOIN blocks USING (exchange, symbol)
    WHERE row_no < first_row - embargo OR row_no > last_row + embargo
)
SELECT numbered.*, coalesce(trained, []) AS train_folds, coalesce(trainers, 0) AS n_train
FROM numbered
LEFT JOIN (
    SELECT exchange, symbol, row_no, list(fold ORDER BY fold) AS trained FROM trains GROUP BY ALL
) USING (exchange, symbol, row_no)
LEFT JOIN (SELECT exchange, symbol, fold, count(*) AS trainers FROM trains GROUP BY ALL)
    USING (exchange, symbol, fold)
