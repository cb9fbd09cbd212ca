-- A stored invoice takes the newest details and keeps its running number.
MERGE INTO invoices AS stored
USING source_table AS latest
ON stored.invoiceid = latest.invoiceid
WHEN MATCHED THEN UPDATE SET
    orderdate = latest.orderdate,
    destinationstate = latest.destinationstate,
    shippingtype = latest.shippingtype,
    referral = latest.referral
WHEN NOT MATCHED THEN INSERT *
