-- Live order lines by state and shipping type (level 0), by state (1) and overall (2).
WITH numbered AS (
    SELECT *, row_number() OVER newest_first AS recency
    FROM temp_view
    WHERE invoiceid IS NOT NULL AND itemid IS NOT NULL
    WINDOW newest_first AS (
        PARTITION BY invoiceid, itemid ORDER BY replicadmstimestamp DESC, file_id DESC, line_no DESC
    )
)
SELECT
    int(grouping(destinationstate) + grouping(shippingtype)) AS total_level,
    destinationstate,
    shippingtype,
    count(*) AS order_lines,
    count(DISTINCT invoiceid) AS invoices,
    sum(quantity) AS units,
    sum(price * quantity) AS amount
FROM numbered
WHERE recency = 1 AND op IS DISTINCT FROM 'D'
GROUP BY ROLLUP (destinationstate, shippingtype)
