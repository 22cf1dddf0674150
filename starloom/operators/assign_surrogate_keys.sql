-- Goods customers numbered 1..N by CustomerID, then every other column, NULLs first.
SELECT CAST(row_number() OVER (ORDER BY CustomerID NULLS FIRST, CompanyName NULLS FIRST, ContactName NULLS FIRST,
                                  ContactTitle NULLS FIRST, Address NULLS FIRST, City NULLS FIRST, Region NULLS FIRST,
                                  PostalCode NULLS FIRST, Country NULLS FIRST, Phone NULLS FIRST, Fax NULLS FIRST) AS BIGINT) AS k,
       CustomerID, CompanyName, ContactName, ContactTitle, Address, City, Region, PostalCode, Country, Phone, Fax
FROM goods_customers
