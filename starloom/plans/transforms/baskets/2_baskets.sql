-- One row per invoice or order that has a line.
DROP TABLE IF EXISTS basket;

CREATE TABLE basket AS
SELECT sourcesystemkey, header_id, count(*) AS line_count, CAST(sum(amount) AS DECIMAL(38,4)) AS amount
FROM sales_line
GROUP BY sourcesystemkey, header_id;
