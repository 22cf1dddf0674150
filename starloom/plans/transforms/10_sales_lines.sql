-- Sales lines of both stores: every line paired with its header.
CREATE TABLE sales_lines AS
SELECT 'CHN' AS sourcesystemkey, l.invoiceid AS header_id, i.invoicedate AS sale_ts,
       CAST(l.quantity AS INT) AS salesquantity,
       CAST(l.quantity AS INT) * CAST(l.unitprice AS DECIMAL(18,4)) AS totalamount
FROM chinook_raw_invoice_line l JOIN chinook_raw_invoice i ON l.invoiceid = i.invoiceid
UNION ALL
SELECT 'NWD', d.orderid, o.orderdate,
       CAST(d.quantity AS INT),
       CAST(d.quantity AS INT) * CAST(d.unitprice AS DECIMAL(18,4))
FROM nw_raw_order_details d JOIN nw_raw_orders o ON d.orderid = o.orderid;
