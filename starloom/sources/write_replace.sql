-- The goods orders as written and read back.
SELECT * FROM goods_orders
