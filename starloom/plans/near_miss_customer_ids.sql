-- Order customer codes with no exact customer match that match after trimming and upper-casing.
WITH refs AS (SELECT CustomerID AS raw_id, count(*) AS orders FROM goods_orders WHERE CustomerID IS NOT NULL GROUP BY 1),
missing AS (SELECT * FROM refs WHERE raw_id NOT IN (SELECT CustomerID FROM goods_customers WHERE CustomerID IS NOT NULL)),
folded AS (SELECT DISTINCT upper(trim(CustomerID)) AS fold, CustomerID AS id FROM goods_customers)
SELECT m.raw_id AS order_customer_id, m.orders, list_sort(list_distinct(list(f.id))) AS matching_ids
FROM missing m JOIN folded f ON upper(trim(m.raw_id)) = f.fold
GROUP BY 1, 2
