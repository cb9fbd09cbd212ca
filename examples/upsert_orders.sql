-- The newest change of each order wins. If that is a delete, the order leaves the table.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC) AS recency
    FROM source_table
)
MERGE INTO lake.shop.orders AS stored
USING (SELECT * FROM numbered WHERE recency = 1) AS latest
ON stored.order_id = latest.order_id
WHEN MATCHED AND latest.op = 'D' THEN DELETE
WHEN MATCHED THEN UPDATE SET *
WHEN NOT MATCHED AND latest.op != 'D' THEN INSERT *
