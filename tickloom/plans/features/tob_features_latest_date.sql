-- uses: tob_layout_scan
WITH bar_input AS (
    SELECT *, max(date) OVER (PARTITION BY exchange, symbol) AS part, 200 AS width, 2 AS horizon
    FROM tob_layout_scan
    QUALIFY ts > part::TIMESTAMP - INTERVAL 200 MILLISECOND
)
SELECT * EXCLUDE (part) RENAME (ret_far AS ret_2s, dir_far AS dir_2s)
FROM (
    -- include: labelled_bars
)
WHERE date = part
