-- Sales lines of both stores: every line paired with its header.
DROP TABLE IF EXISTS sales_line;

CREATE TABLE sales_line (sourcesystemkey STRING, header_id BIGINT, amount DECIMAL(29,4));

INSERT INTO sales_line
SELECT 'CHN', invoiceid, CAST(quantity AS INT) * CAST(unitprice AS DECIMAL(18,4))
FROM chinook_raw_invoice_line JOIN chinook_raw_invoice USING (invoiceid);

INSERT INTO sales_line
SELECT 'NWD', orderid, CAST(quantity AS INT) * CAST(unitprice AS DECIMAL(18,4))
FROM nw_raw_order_details JOIN nw_raw_orders USING (orderid);
