-- Bring a copy of a table with unique keys in line with the last thing that happened to each key.
WITH numbered AS (
    SELECT *, row_number() OVER newest_first AS recency
    FROM (SELECT *, change_type IN ('insert', 'after') AS is_present FROM source_table)
    WINDOW newest_first AS (
        PARTITION BY invoiceid, itemid ORDER BY commit_version DESC, is_present DESC
    )
)
MERGE INTO replica AS stored
USING (SELECT * FROM numbered WHERE recency = 1) AS latest
ON stored.invoiceid = latest.invoiceid AND stored.itemid = latest.itemid
WHEN MATCHED AND NOT latest.is_present THEN DELETE
WHEN MATCHED THEN UPDATE SET *
WHEN NOT MATCHED AND latest.is_present THEN INSERT *
