-- Lines whose invoice or order is missing, per source.
SELECT 'CHN' AS sourcesystemkey, count(*) AS orphan_lines, CAST(coalesce(sum(Quantity), 0) AS BIGINT) AS orphan_quantity
FROM music_invoice_line il WHERE NOT EXISTS (SELECT 1 FROM music_invoice i WHERE i.InvoiceId = il.InvoiceId)
UNION ALL
SELECT 'NWD', count(*), CAST(coalesce(sum(Quantity), 0) AS BIGINT)
FROM goods_order_details od WHERE NOT EXISTS (SELECT 1 FROM goods_orders o WHERE o.OrderID = od.OrderID)
