-- The newest change of each invoice, with a running number for those that are not stored yet.
-- One window over all new invoices would be one task. So they are counted within blocks of 2^21 ids,
-- blocks within areas of 2^21 blocks, and then areas: no window has more than 2^22 rows.
WITH changes AS (
    SELECT * FROM temp_view WHERE invoiceid IS NOT NULL AND op IS DISTINCT FROM 'D'
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY invoiceid ORDER BY replicadmstimestamp DESC, file_id DESC, line_no DESC
    ) AS recency
    FROM changes
),
unnumbered AS (
    SELECT invoiceid, invoiceid >> 21 AS block, invoiceid >> 42 AS area
    FROM (SELECT DISTINCT invoiceid FROM changes) ANTI JOIN stored_invoices USING (invoiceid)
),
blocks AS (
    SELECT block, sum(count(*)) OVER (PARTITION BY area ORDER BY block) - count(*) AS before_block
    FROM unnumbered GROUP BY area, block
),
areas AS (
    SELECT area, sum(count(*)) OVER (ORDER BY area) - count(*) AS before_area
    FROM unnumbered GROUP BY area
),
numbered AS (
    SELECT invoiceid,
        (SELECT coalesce(max(invoice_key), 0) FROM stored_invoices) + before_area + before_block
            + row_number() OVER (PARTITION BY block ORDER BY invoiceid) AS invoice_key
    FROM unnumbered JOIN areas USING (area) JOIN blocks USING (block)
)
SELECT invoiceid, invoice_key, orderdate, destinationstate, shippingtype, referral
FROM ranked LEFT JOIN numbered USING (invoiceid)
WHERE recency = 1
