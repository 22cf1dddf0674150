-- Products in at least 1% of order-detail rows, with exact counts.
SELECT ProductID, count(*) AS est_rows FROM goods_order_details
GROUP BY 1 HAVING count(*) >= 0.01 * (SELECT count(*) FROM goods_order_details)
