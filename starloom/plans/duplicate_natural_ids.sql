-- Customer ids held by more than one row, and how many of their rows differ.
SELECT customer_id, count(*) AS copies, count(DISTINCT details) AS distinct_versions
FROM (
  SELECT concat('CHN_', CustomerId) AS customer_id,
         row(Company, Address, City, State, PostalCode, Country, Phone, Fax, Email) AS details
  FROM music_customer
  UNION ALL
  SELECT concat('NWD_', CustomerID),
         row(CompanyName, Address, City, Region, PostalCode, Country, Phone, Fax, CAST(NULL AS VARCHAR))
  FROM goods_customers
)
GROUP BY customer_id
HAVING count(*) > 1
