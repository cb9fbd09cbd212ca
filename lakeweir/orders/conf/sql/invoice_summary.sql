-- The totals of each invoice over its live order lines.
WITH numbered AS (
    SELECT *, row_number() OVER newest_first AS recency
    FROM temp_view
    WHERE invoiceid IS NOT NULL AND itemid IS NOT NULL
    WINDOW newest_first AS (
        PARTITION BY invoiceid, itemid ORDER BY replicadmstimestamp DESC, row_id DESC
    )
)
SELECT
    invoiceid,
    count(*) AS order_lines,
    sum(quantity) AS units,
    sum(price * quantity) AS amount,
    min(orderdate) AS first_orderdate
FROM numbered
WHERE recency = 1 AND op IS DISTINCT FROM 'D'
GROUP BY invoiceid
