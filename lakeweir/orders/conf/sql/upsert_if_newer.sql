-- For a table that several feeds share. A row keeps the time and feed of its last change, so the
-- result is the same whichever job commits first.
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
WHEN MATCHED
    AND (latest.replicadmstimestamp, latest.feed) >= (stored.replicadmstimestamp, stored.feed)
    THEN UPDATE SET *
WHEN NOT MATCHED THEN INSERT *
