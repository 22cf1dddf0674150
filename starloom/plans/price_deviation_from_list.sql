-- Products whose lines were charged a price other than the list price.
WITH m AS (
  SELECT 'CHN_' || CAST(t.TrackId AS VARCHAR) AS product_id, t.UnitPrice AS list_price, il.UnitPrice AS price
  FROM music_invoice_line il JOIN music_track t ON t.TrackId = il.TrackId
  UNION ALL
  SELECT 'NWD_' || CAST(p.ProductID AS VARCHAR), p.UnitPrice, od.UnitPrice
  FROM goods_order_details od JOIN goods_products p ON p.ProductID = od.ProductID
)
SELECT product_id, list_price, count(*) AS lines,
       count(*) FILTER (WHERE price IS NOT NULL AND price <> list_price) AS off_list_lines,
       min(price) AS min_price, max(price) AS max_price
FROM m GROUP BY 1, 2
HAVING count(*) FILTER (WHERE price IS NOT NULL AND price <> list_price) > 0
