-- Cancel the order lines that have no units left, reprice the others, and add new ones.
MERGE INTO lake.trade.orders AS stored
USING (
    SELECT *
    FROM (
        SELECT *, row_number() OVER newest_first AS recency
        FROM source_table
        WINDOW newest_first AS (
            PARTITION BY invoiceid, itemid
            ORDER BY replicadmstimestamp DESC, file_id DESC, line_no DESC
        )
    )
    WHERE recency = 1
) AS latest
ON stored.invoiceid = latest.invoiceid AND stored.itemid = latest.itemid
WHEN MATCHED AND latest.quantity <= 0 THEN DELETE
WHEN MATCHED AND latest.price IS NOT NULL
    THEN UPDATE SET price = latest.price, quantity = latest.quantity
WHEN NOT MATCHED AND latest.op IS DISTINCT FROM 'D' THEN INSERT *;
