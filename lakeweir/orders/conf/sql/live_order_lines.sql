-- The state of every order line whose newest change is not a delete.
WITH numbered AS (
    SELECT *, row_number() OVER newest_first AS recency
    FROM temp_view
    WINDOW newest_first AS (
        PARTITION BY invoiceid, itemid ORDER BY replicadmstimestamp DESC, file_id DESC, line_no DESC
    )
)
SELECT * EXCEPT (file_id, line_no, op, replicadmstimestamp, recency)
FROM numbered
WHERE recency = 1 AND op IS DISTINCT FROM 'D'
