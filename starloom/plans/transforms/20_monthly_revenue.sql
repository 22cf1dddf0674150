-- Lines, units and revenue per source and month, from the sales lines above.
CREATE TABLE monthly_revenue AS
SELECT sourcesystemkey, year(sale_ts) AS year, month(sale_ts) AS month,
       count(*) AS lines, sum(salesquantity) AS quantity,
       CAST(sum(totalamount) AS DECIMAL(38,4)) AS revenue
FROM sales_lines
WHERE sale_ts IS NOT NULL
GROUP BY sourcesystemkey, year(sale_ts), month(sale_ts);
