-- The changes that sell something, with tidied text and their month and amount.
SELECT
    file_id,
    line_no,
    invoiceid,
    itemid,
    lower(nullif(trim(category), '')) AS category,
    upper(nullif(trim(destinationstate), '')) AS destinationstate,
    date_format(orderdate, 'yyyy-MM') AS order_month,
    price * quantity AS amount
FROM temp_view
WHERE invoiceid IS NOT NULL AND itemid IS NOT NULL AND quantity > 0 AND op IS DISTINCT FROM 'D'
