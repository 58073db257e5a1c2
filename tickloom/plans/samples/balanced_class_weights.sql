-- uses: logistic_folds
SELECT exchange, symbol, trained AS fold, dir_1s AS label,
       (sum(count(*)) OVER one_fold)::BIGINT AS n_train, count(*) AS class_rows,
       sum(count(*)) OVER one_fold / (count(*) OVER one_fold * count(*)) AS weight
FROM (SELECT *, unnest(train_folds) AS trained FROM logistic_folds)
GROUP BY exchange, symbol, trained, dir_1s
WINDOW one_fold AS (PARTITION BY exchange, symbol, trained)
