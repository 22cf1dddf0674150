-- Goods customers mapped onto the shared customer columns.
SELECT 'NWD_' || CustomerID AS customer_id, CompanyName AS company, Address AS address,
       City AS city, Region AS state, PostalCode AS postalcode, Country AS country,
       Phone AS phone, CAST(NULL AS VARCHAR) AS email, Fax AS fax, 'NWD' AS source_code
FROM goods_customers
