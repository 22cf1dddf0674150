-- Source systems that have sales lines.
SELECT * FROM (VALUES ('CHN', 'Chinook', 'Digital Music Store'), ('NWD', 'Northwind', 'Physical Goods Store'))
       AS s(sourcesystemkey, source_system_name, description)
WHERE (sourcesystemkey = 'CHN' AND EXISTS (SELECT 1 FROM music_invoice_line il JOIN music_invoice i ON il.InvoiceId = i.InvoiceId))
   OR (sourcesystemkey = 'NWD' AND EXISTS (SELECT 1 FROM goods_order_details od JOIN goods_orders o ON od.OrderID = o.OrderID))
