-- Customer dimension: music then goods customers with prefixed ids, keyed 1..N
-- in order of customer_id and then every other column (NULLs first).
-- Text over a declared length is an error; an address may have any length.
WITH c AS (
  SELECT 'CHN_' || CAST(CustomerId AS VARCHAR) AS customer_id, Company AS company, Address AS address,
         City AS city, State AS state, PostalCode AS postalcode, Country AS country, Phone AS phone,
         Email AS email, Fax AS fax
  FROM music_customer
  UNION ALL
  SELECT 'NWD_' || CustomerID, CompanyName, Address, City, Region, PostalCode, Country, Phone, NULL, Fax
  FROM goods_customers
)
SELECT CAST(row_number() OVER (ORDER BY customer_id NULLS FIRST, company NULLS FIRST, address NULLS FIRST,
            city NULLS FIRST, state NULLS FIRST, postalcode NULLS FIRST, country NULLS FIRST, phone NULLS FIRST,
            email NULLS FIRST, fax NULLS FIRST) AS BIGINT) AS customerkey,
       CASE WHEN length(customer_id) > 100 OR length(company) > 255 OR length(city) > 100 OR length(state) > 100 OR length(postalcode) > 50 OR length(country) > 100 OR length(phone) > 100 OR length(email) > 255 OR length(fax) > 100 THEN error('value longer than its declared length') ELSE customer_id END AS customer_id, company, address, city, state, postalcode, country, phone, email, fax
FROM c
