-- uses: taker_folds
SELECT exchange, symbol, ts, row_no, fold, train_folds FROM taker_folds
