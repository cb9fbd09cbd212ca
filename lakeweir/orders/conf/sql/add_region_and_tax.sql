-- Every change with the sales region and the tax of its state, where the state is known.
SELECT
    change.file_id,
    change.line_no,
    change.invoiceid,
    change.itemid,
    change.destinationstate,
    region.sales_region,
    change.price * change.quantity * region.tax_rate AS tax
FROM temp_view AS change
LEFT JOIN state_regions AS region ON region.state_code = upper(trim(change.destinationstate))
