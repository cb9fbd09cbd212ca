-- As upsert_from_files, but naming every column, so that a column added to the table is left alone.
WITH numbered AS (
    SELECT *, row_number() OVER newest_first AS recency
    FROM source_table
    WINDOW newest_first AS (
        PARTITION BY invoiceid, itemid ORDER BY replicadmstimestamp DESC, file_id DESC, line_no DESC
    )
)
MERGE INTO orders AS stored
USING (SELECT * FROM numbered WHERE recency = 1) AS latest
ON stored.invoiceid = latest.invoiceid AND stored.itemid = latest.itemid
WHEN MATCHED THEN UPDATE SET
    category = latest.category, price = latest.price, quantity = latest.quantity,
    orderdate = latest.orderdate, destinationstate = latest.destinationstate,
    shippingtype = latest.shippingtype, referral = latest.referral
WHEN NOT MATCHED THEN INSERT (
    invoiceid, itemid, category, price, quantity,
    orderdate, destinationstate, shippingtype, referral
) VALUES (
    latest.invoiceid, latest.itemid, latest.category, latest.price, latest.quantity,
    latest.orderdate, latest.destinationstate, latest.shippingtype, latest.referral
)
