-- Rows, NULLs and distinct values of every column of the twelve store tables.
SELECT 'music_genre' AS table_name, 'GenreId' AS column_name, count(*) AS row_count, count(*) - count("GenreId") AS null_count, count(DISTINCT "GenreId") AS distinct_count FROM music_genre
UNION ALL
SELECT 'music_genre' AS table_name, 'Name' AS column_name, count(*) AS row_count, count(*) - count("Name") AS null_count, count(DISTINCT "Name") AS distinct_count FROM music_genre
UNION ALL
SELECT 'music_employee' AS table_name, 'EmployeeId' AS column_name, count(*) AS row_count, count(*) - count("EmployeeId") AS null_count, count(DISTINCT "EmployeeId") AS distinct_count FROM music_employee
UNION ALL
SELECT 'music_employee' AS table_name, 'LastName' AS column_name, count(*) AS row_count, count(*) - count("LastName") AS null_count, count(DISTINCT "LastName") AS distinct_count FROM music_employee
UNION ALL
SELECT 'music_employee' AS table_name, 'FirstName' AS column_name, count(*) AS row_count, count(*) - count("FirstName") AS null_count, count(DISTINCT "FirstName") AS distinct_count FROM music_employee
UNION ALL
SELECT 'music_employee' AS table_name, 'Title' AS column_name, count(*) AS row_count, count(*) - count("Title") AS null_count, count(DISTINCT "Title") AS distinct_count FROM music_employee
UNION ALL
SELECT 'music_employee' AS table_name, 'BirthDate' AS column_name, count(*) AS row_count, count(*) - count("BirthDate") AS null_count, count(DISTINCT "BirthDate") AS distinct_count FROM music_employee
UNION ALL
SELECT 'music_employee' AS table_name, 'HireDate' AS column_name, count(*) AS row_count, count(*) - count("HireDate") AS null_count, count(DISTINCT "HireDate") AS distinct_count FROM music_employee
UNION ALL
SELECT 'music_employee' AS table_name, 'Address' AS column_name, count(*) AS row_count, count(*) - count("Address") AS null_count, count(DISTINCT "Address") AS distinct_count FROM music_employee
UNION ALL
SELECT 'music_employee' AS table_name, 'City' AS column_name, count(*) AS row_count, count(*) - count("City") AS null_count, count(DISTINCT "City") AS distinct_count FROM music_employee
UNION ALL
SELECT 'music_employee' AS table_name, 'State' AS column_name, count(*) AS row_count, count(*) - count("State") AS null_count, count(DISTINCT "State") AS distinct_count FROM music_employee
UNION ALL
SELECT 'music_employee' AS table_name, 'PostalCode' AS column_name, count(*) AS row_count, count(*) - count("PostalCode") AS null_count, count(DISTINCT "PostalCode") AS distinct_count FROM music_employee
UNION ALL
SELECT 'music_employee' AS table_name, 'Country' AS column_name, count(*) AS row_count, count(*) - count("Country") AS null_count, count(DISTINCT "Country") AS distinct_count FROM music_employee
UNION ALL
SELECT 'music_employee' AS table_name, 'ReportsTo' AS column_name, count(*) AS row_count, count(*) - count("ReportsTo") AS null_count, count(DISTINCT "ReportsTo") AS distinct_count FROM music_employee
UNION ALL
SELECT 'music_employee' AS table_name, 'Phone' AS column_name, count(*) AS row_count, count(*) - count("Phone") AS null_count, count(DISTINCT "Phone") AS distinct_count FROM music_employee
UNION ALL
SELECT 'music_employee' AS table_name, 'Fax' AS column_name, count(*) AS row_count, count(*) - count("Fax") AS null_count, count(DISTINCT "Fax") AS distinct_count FROM music_employee
UNION ALL
SELECT 'music_employee' AS table_name, 'Email' AS column_name, count(*) AS row_count, count(*) - count("Email") AS null_count, count(DISTINCT "Email") AS distinct_count FROM music_employee
UNION ALL
SELECT 'music_customer' AS table_name, 'CustomerId' AS column_name, count(*) AS row_count, count(*) - count("CustomerId") AS null_count, count(DISTINCT "CustomerId") AS distinct_count FROM music_customer
UNION ALL
SELECT 'music_customer' AS table_name, 'FirstName' AS column_name, count(*) AS row_count, count(*) - count("FirstName") AS null_count, count(DISTINCT "FirstName") AS distinct_count FROM music_customer
UNION ALL
SELECT 'music_customer' AS table_name, 'LastName' AS column_name, count(*) AS row_count, count(*) - count("LastName") AS null_count, count(DISTINCT "LastName") AS distinct_count FROM music_customer
UNION ALL
SELECT 'music_customer' AS table_name, 'Company' AS column_name, count(*) AS row_count, count(*) - count("Company") AS null_count, count(DISTINCT "Company") AS distinct_count FROM music_customer
UNION ALL
SELECT 'music_customer' AS table_name, 'Address' AS column_name, count(*) AS row_count, count(*) - count("Address") AS null_count, count(DISTINCT "Address") AS distinct_count FROM music_customer
UNION ALL
SELECT 'music_customer' AS table_name, 'City' AS column_name, count(*) AS row_count, count(*) - count("City") AS null_count, count(DISTINCT "City") AS distinct_count FROM music_customer
UNION ALL
SELECT 'music_customer' AS table_name, 'State' AS column_name, count(*) AS row_count, count(*) - count("State") AS null_count, count(DISTINCT "State") AS distinct_count FROM music_customer
UNION ALL
SELECT 'music_customer' AS table_name, 'Country' AS column_name, count(*) AS row_count, count(*) - count("Country") AS null_count, count(DISTINCT "Country") AS distinct_count FROM music_customer
UNION ALL
SELECT 'music_customer' AS table_name, 'PostalCode' AS column_name, count(*) AS row_count, count(*) - count("PostalCode") AS null_count, count(DISTINCT "PostalCode") AS distinct_count FROM music_customer
UNION ALL
SELECT 'music_customer' AS table_name, 'Phone' AS column_name, count(*) AS row_count, count(*) - count("Phone") AS null_count, count(DISTINCT "Phone") AS distinct_count FROM music_customer
UNION ALL
SELECT 'music_customer' AS table_name, 'Fax' AS column_name, count(*) AS row_count, count(*) - count("Fax") AS null_count, count(DISTINCT "Fax") AS distinct_count FROM music_customer
UNION ALL
SELECT 'music_customer' AS table_name, 'Email' AS column_name, count(*) AS row_count, count(*) - count("Email") AS null_count, count(DISTINCT "Email") AS distinct_count FROM music_customer
UNION ALL
SELECT 'music_customer' AS table_name, 'SupportRepId' AS column_name, count(*) AS row_count, count(*) - count("SupportRepId") AS null_count, count(DISTINCT "SupportRepId") AS distinct_count FROM music_customer
UNION ALL
SELECT 'music_track' AS table_name, 'TrackId' AS column_name, count(*) AS row_count, count(*) - count("TrackId") AS null_count, count(DISTINCT "TrackId") AS distinct_count FROM music_track
UNION ALL
SELECT 'music_track' AS table_name, 'Name' AS column_name, count(*) AS row_count, count(*) - count("Name") AS null_count, count(DISTINCT "Name") AS distinct_count FROM music_track
UNION ALL
SELECT 'music_track' AS table_name, 'AlbumId' AS column_name, count(*) AS row_count, count(*) - count("AlbumId") AS null_count, count(DISTINCT "AlbumId") AS distinct_count FROM music_track
UNION ALL
SELECT 'music_track' AS table_name, 'MediaTypeId' AS column_name, count(*) AS row_count, count(*) - count("MediaTypeId") AS null_count, count(DISTINCT "MediaTypeId") AS distinct_count FROM music_track
UNION ALL
SELECT 'music_track' AS table_name, 'GenreId' AS column_name, count(*) AS row_count, count(*) - count("GenreId") AS null_count, count(DISTINCT "GenreId") AS distinct_count FROM music_track
UNION ALL
SELECT 'music_track' AS table_name, 'Composer' AS column_name, count(*) AS row_count, count(*) - count("Composer") AS null_count, count(DISTINCT "Composer") AS distinct_count FROM music_track
UNION ALL
SELECT 'music_track' AS table_name, 'Milliseconds' AS column_name, count(*) AS row_count, count(*) - count("Milliseconds") AS null_count, count(DISTINCT "Milliseconds") AS distinct_count FROM music_track
UNION ALL
SELECT 'music_track' AS table_name, 'Bytes' AS column_name, count(*) AS row_count, count(*) - count("Bytes") AS null_count, count(DISTINCT "Bytes") AS distinct_count FROM music_track
UNION ALL
SELECT 'music_track' AS table_name, 'UnitPrice' AS column_name, count(*) AS row_count, count(*) - count("UnitPrice") AS null_count, count(DISTINCT "UnitPrice") AS distinct_count FROM music_track
UNION ALL
SELECT 'music_invoice' AS table_name, 'InvoiceId' AS column_name, count(*) AS row_count, count(*) - count("InvoiceId") AS null_count, count(DISTINCT "InvoiceId") AS distinct_count FROM music_invoice
UNION ALL
SELECT 'music_invoice' AS table_name, 'CustomerId' AS column_name, count(*) AS row_count, count(*) - count("CustomerId") AS null_count, count(DISTINCT "CustomerId") AS distinct_count FROM music_invoice
UNION ALL
SELECT 'music_invoice' AS table_name, 'InvoiceDate' AS column_name, count(*) AS row_count, count(*) - count("InvoiceDate") AS null_count, count(DISTINCT "InvoiceDate") AS distinct_count FROM music_invoice
UNION ALL
SELECT 'music_invoice' AS table_name, 'BillingAddress' AS column_name, count(*) AS row_count, count(*) - count("BillingAddress") AS null_count, count(DISTINCT "BillingAddress") AS distinct_count FROM music_invoice
UNION ALL
SELECT 'music_invoice' AS table_name, 'BillingCity' AS column_name, count(*) AS row_count, count(*) - count("BillingCity") AS null_count, count(DISTINCT "BillingCity") AS distinct_count FROM music_invoice
UNION ALL
SELECT 'music_invoice' AS table_name, 'BillingState' AS column_name, count(*) AS row_count, count(*) - count("BillingState") AS null_count, count(DISTINCT "BillingState") AS distinct_count FROM music_invoice
UNION ALL
SELECT 'music_invoice' AS table_name, 'BillingCountry' AS column_name, count(*) AS row_count, count(*) - count("BillingCountry") AS null_count, count(DISTINCT "BillingCountry") AS distinct_count FROM music_invoice
UNION ALL
SELECT 'music_invoice' AS table_name, 'BillingPostalCode' AS column_name, count(*) AS row_count, count(*) - count("BillingPostalCode") AS null_count, count(DISTINCT "BillingPostalCode") AS distinct_count FROM music_invoice
UNION ALL
SELECT 'music_invoice' AS table_name, 'Total' AS column_name, count(*) AS row_count, count(*) - count("Total") AS null_count, count(DISTINCT "Total") AS distinct_count FROM music_invoice
UNION ALL
SELECT 'music_invoice_line' AS table_name, 'InvoiceLineId' AS column_name, count(*) AS row_count, count(*) - count("InvoiceLineId") AS null_count, count(DISTINCT "InvoiceLineId") AS distinct_count FROM music_invoice_line
UNION ALL
SELECT 'music_invoice_line' AS table_name, 'InvoiceId' AS column_name, count(*) AS row_count, count(*) - count("InvoiceId") AS null_count, count(DISTINCT "InvoiceId") AS distinct_count FROM music_invoice_line
UNION ALL
SELECT 'music_invoice_line' AS table_name, 'TrackId' AS column_name, count(*) AS row_count, count(*) - count("TrackId") AS null_count, count(DISTINCT "TrackId") AS distinct_count FROM music_invoice_line
UNION ALL
SELECT 'music_invoice_line' AS table_name, 'UnitPrice' AS column_name, count(*) AS row_count, count(*) - count("UnitPrice") AS null_count, count(DISTINCT "UnitPrice") AS distinct_count FROM music_invoice_line
UNION ALL
SELECT 'music_invoice_line' AS table_name, 'Quantity' AS column_name, count(*) AS row_count, count(*) - count("Quantity") AS null_count, count(DISTINCT "Quantity") AS distinct_count FROM music_invoice_line
UNION ALL
SELECT 'goods_categories' AS table_name, 'CategoryID' AS column_name, count(*) AS row_count, count(*) - count("CategoryID") AS null_count, count(DISTINCT "CategoryID") AS distinct_count FROM goods_categories
UNION ALL
SELECT 'goods_categories' AS table_name, 'CategoryName' AS column_name, count(*) AS row_count, count(*) - count("CategoryName") AS null_count, count(DISTINCT "CategoryName") AS distinct_count FROM goods_categories
UNION ALL
SELECT 'goods_categories' AS table_name, 'Description' AS column_name, count(*) AS row_count, count(*) - count("Description") AS null_count, count(DISTINCT "Description") AS distinct_count FROM goods_categories
UNION ALL
SELECT 'goods_categories' AS table_name, 'Picture' AS column_name, count(*) AS row_count, count(*) - count("Picture") AS null_count, count(DISTINCT "Picture") AS distinct_count FROM goods_categories
UNION ALL
SELECT 'goods_employees' AS table_name, 'EmployeeID' AS column_name, count(*) AS row_count, count(*) - count("EmployeeID") AS null_count, count(DISTINCT "EmployeeID") AS distinct_count FROM goods_employees
UNION ALL
SELECT 'goods_employees' AS table_name, 'LastName' AS column_name, count(*) AS row_count, count(*) - count("LastName") AS null_count, count(DISTINCT "LastName") AS distinct_count FROM goods_employees
UNION ALL
SELECT 'goods_employees' AS table_name, 'FirstName' AS column_name, count(*) AS row_count, count(*) - count("FirstName") AS null_count, count(DISTINCT "FirstName") AS distinct_count FROM goods_employees
UNION ALL
SELECT 'goods_employees' AS table_name, 'Title' AS column_name, count(*) AS row_count, count(*) - count("Title") AS null_count, count(DISTINCT "Title") AS distinct_count FROM goods_employees
UNION ALL
SELECT 'goods_employees' AS table_name, 'TitleOfCourtesy' AS column_name, count(*) AS row_count, count(*) - count("TitleOfCourtesy") AS null_count, count(DISTINCT "TitleOfCourtesy") AS distinct_count FROM goods_employees
UNION ALL
SELECT 'goods_employees' AS table_name, 'BirthDate' AS column_name, count(*) AS row_count, count(*) - count("BirthDate") AS null_count, count(DISTINCT "BirthDate") AS distinct_count FROM goods_employees
UNION ALL
SELECT 'goods_employees' AS table_name, 'HireDate' AS column_name, count(*) AS row_count, count(*) - count("HireDate") AS null_count, count(DISTINCT "HireDate") AS distinct_count FROM goods_employees
UNION ALL
SELECT 'goods_employees' AS table_name, 'Address' AS column_name, count(*) AS row_count, count(*) - count("Address") AS null_count, count(DISTINCT "Address") AS distinct_count FROM goods_employees
UNION ALL
SELECT 'goods_employees' AS table_name, 'City' AS column_name, count(*) AS row_count, count(*) - count("City") AS null_count, count(DISTINCT "City") AS distinct_count FROM goods_employees
UNION ALL
SELECT 'goods_employees' AS table_name, 'Region' AS column_name, count(*) AS row_count, count(*) - count("Region") AS null_count, count(DISTINCT "Region") AS distinct_count FROM goods_employees
UNION ALL
SELECT 'goods_employees' AS table_name, 'PostalCode' AS column_name, count(*) AS row_count, count(*) - count("PostalCode") AS null_count, count(DISTINCT "PostalCode") AS distinct_count FROM goods_employees
UNION ALL
SELECT 'goods_employees' AS table_name, 'Country' AS column_name, count(*) AS row_count, count(*) - count("Country") AS null_count, count(DISTINCT "Country") AS distinct_count FROM goods_employees
UNION ALL
SELECT 'goods_employees' AS table_name, 'HomePhone' AS column_name, count(*) AS row_count, count(*) - count("HomePhone") AS null_count, count(DISTINCT "HomePhone") AS distinct_count FROM goods_employees
UNION ALL
SELECT 'goods_employees' AS table_name, 'Extension' AS column_name, count(*) AS row_count, count(*) - count("Extension") AS null_count, count(DISTINCT "Extension") AS distinct_count FROM goods_employees
UNION ALL
SELECT 'goods_employees' AS table_name, 'Notes' AS column_name, count(*) AS row_count, count(*) - count("Notes") AS null_count, count(DISTINCT "Notes") AS distinct_count FROM goods_employees
UNION ALL
SELECT 'goods_employees' AS table_name, 'ReportsTo' AS column_name, count(*) AS row_count, count(*) - count("ReportsTo") AS null_count, count(DISTINCT "ReportsTo") AS distinct_count FROM goods_employees
UNION ALL
SELECT 'goods_customers' AS table_name, 'CustomerID' AS column_name, count(*) AS row_count, count(*) - count("CustomerID") AS null_count, count(DISTINCT "CustomerID") AS distinct_count FROM goods_customers
UNION ALL
SELECT 'goods_customers' AS table_name, 'CompanyName' AS column_name, count(*) AS row_count, count(*) - count("CompanyName") AS null_count, count(DISTINCT "CompanyName") AS distinct_count FROM goods_customers
UNION ALL
SELECT 'goods_customers' AS table_name, 'ContactName' AS column_name, count(*) AS row_count, count(*) - count("ContactName") AS null_count, count(DISTINCT "ContactName") AS distinct_count FROM goods_customers
UNION ALL
SELECT 'goods_customers' AS table_name, 'ContactTitle' AS column_name, count(*) AS row_count, count(*) - count("ContactTitle") AS null_count, count(DISTINCT "ContactTitle") AS distinct_count FROM goods_customers
UNION ALL
SELECT 'goods_customers' AS table_name, 'Address' AS column_name, count(*) AS row_count, count(*) - count("Address") AS null_count, count(DISTINCT "Address") AS distinct_count FROM goods_customers
UNION ALL
SELECT 'goods_customers' AS table_name, 'City' AS column_name, count(*) AS row_count, count(*) - count("City") AS null_count, count(DISTINCT "City") AS distinct_count FROM goods_customers
UNION ALL
SELECT 'goods_customers' AS table_name, 'Region' AS column_name, count(*) AS row_count, count(*) - count("Region") AS null_count, count(DISTINCT "Region") AS distinct_count FROM goods_customers
UNION ALL
SELECT 'goods_customers' AS table_name, 'PostalCode' AS column_name, count(*) AS row_count, count(*) - count("PostalCode") AS null_count, count(DISTINCT "PostalCode") AS distinct_count FROM goods_customers
UNION ALL
SELECT 'goods_customers' AS table_name, 'Country' AS column_name, count(*) AS row_count, count(*) - count("Country") AS null_count, count(DISTINCT "Country") AS distinct_count FROM goods_customers
UNION ALL
SELECT 'goods_customers' AS table_name, 'Phone' AS column_name, count(*) AS row_count, count(*) - count("Phone") AS null_count, count(DISTINCT "Phone") AS distinct_count FROM goods_customers
UNION ALL
SELECT 'goods_customers' AS table_name, 'Fax' AS column_name, count(*) AS row_count, count(*) - count("Fax") AS null_count, count(DISTINCT "Fax") AS distinct_count FROM goods_customers
UNION ALL
SELECT 'goods_products' AS table_name, 'ProductID' AS column_name, count(*) AS row_count, count(*) - count("ProductID") AS null_count, count(DISTINCT "ProductID") AS distinct_count FROM goods_products
UNION ALL
SELECT 'goods_products' AS table_name, 'ProductName' AS column_name, count(*) AS row_count, count(*) - count("ProductName") AS null_count, count(DISTINCT "ProductName") AS distinct_count FROM goods_products
UNION ALL
SELECT 'goods_products' AS table_name, 'SupplierID' AS column_name, count(*) AS row_count, count(*) - count("SupplierID") AS null_count, count(DISTINCT "SupplierID") AS distinct_count FROM goods_products
UNION ALL
SELECT 'goods_products' AS table_name, 'CategoryID' AS column_name, count(*) AS row_count, count(*) - count("CategoryID") AS null_count, count(DISTINCT "CategoryID") AS distinct_count FROM goods_products
UNION ALL
SELECT 'goods_products' AS table_name, 'QuantityPerUnit' AS column_name, count(*) AS row_count, count(*) - count("QuantityPerUnit") AS null_count, count(DISTINCT "QuantityPerUnit") AS distinct_count FROM goods_products
UNION ALL
SELECT 'goods_products' AS table_name, 'UnitPrice' AS column_name, count(*) AS row_count, count(*) - count("UnitPrice") AS null_count, count(DISTINCT "UnitPrice") AS distinct_count FROM goods_products
UNION ALL
SELECT 'goods_products' AS table_name, 'UnitsInStock' AS column_name, count(*) AS row_count, count(*) - count("UnitsInStock") AS null_count, count(DISTINCT "UnitsInStock") AS distinct_count FROM goods_products
UNION ALL
SELECT 'goods_products' AS table_name, 'UnitsOnOrder' AS column_name, count(*) AS row_count, count(*) - count("UnitsOnOrder") AS null_count, count(DISTINCT "UnitsOnOrder") AS distinct_count FROM goods_products
UNION ALL
SELECT 'goods_products' AS table_name, 'ReorderLevel' AS column_name, count(*) AS row_count, count(*) - count("ReorderLevel") AS null_count, count(DISTINCT "ReorderLevel") AS distinct_count FROM goods_products
UNION ALL
SELECT 'goods_products' AS table_name, 'Discontinued' AS column_name, count(*) AS row_count, count(*) - count("Discontinued") AS null_count, count(DISTINCT "Discontinued") AS distinct_count FROM goods_products
UNION ALL
SELECT 'goods_orders' AS table_name, 'OrderID' AS column_name, count(*) AS row_count, count(*) - count("OrderID") AS null_count, count(DISTINCT "OrderID") AS distinct_count FROM goods_orders
UNION ALL
SELECT 'goods_orders' AS table_name, 'CustomerID' AS column_name, count(*) AS row_count, count(*) - count("CustomerID") AS null_count, count(DISTINCT "CustomerID") AS distinct_count FROM goods_orders
UNION ALL
SELECT 'goods_orders' AS table_name, 'EmployeeID' AS column_name, count(*) AS row_count, count(*) - count("EmployeeID") AS null_count, count(DISTINCT "EmployeeID") AS distinct_count FROM goods_orders
UNION ALL
SELECT 'goods_orders' AS table_name, 'OrderDate' AS column_name, count(*) AS row_count, count(*) - count("OrderDate") AS null_count, count(DISTINCT "OrderDate") AS distinct_count FROM goods_orders
UNION ALL
SELECT 'goods_orders' AS table_name, 'RequiredDate' AS column_name, count(*) AS row_count, count(*) - count("RequiredDate") AS null_count, count(DISTINCT "RequiredDate") AS distinct_count FROM goods_orders
UNION ALL
SELECT 'goods_orders' AS table_name, 'ShippedDate' AS column_name, count(*) AS row_count, count(*) - count("ShippedDate") AS null_count, count(DISTINCT "ShippedDate") AS distinct_count FROM goods_orders
UNION ALL
SELECT 'goods_orders' AS table_name, 'ShipVia' AS column_name, count(*) AS row_count, count(*) - count("ShipVia") AS null_count, count(DISTINCT "ShipVia") AS distinct_count FROM goods_orders
UNION ALL
SELECT 'goods_orders' AS table_name, 'Freight' AS column_name, count(*) AS row_count, count(*) - count("Freight") AS null_count, count(DISTINCT "Freight") AS distinct_count FROM goods_orders
UNION ALL
SELECT 'goods_orders' AS table_name, 'ShipName' AS column_name, count(*) AS row_count, count(*) - count("ShipName") AS null_count, count(DISTINCT "ShipName") AS distinct_count FROM goods_orders
UNION ALL
SELECT 'goods_orders' AS table_name, 'ShipAddress' AS column_name, count(*) AS row_count, count(*) - count("ShipAddress") AS null_count, count(DISTINCT "ShipAddress") AS distinct_count FROM goods_orders
UNION ALL
SELECT 'goods_orders' AS table_name, 'ShipCity' AS column_name, count(*) AS row_count, count(*) - count("ShipCity") AS null_count, count(DISTINCT "ShipCity") AS distinct_count FROM goods_orders
UNION ALL
SELECT 'goods_orders' AS table_name, 'ShipRegion' AS column_name, count(*) AS row_count, count(*) - count("ShipRegion") AS null_count, count(DISTINCT "ShipRegion") AS distinct_count FROM goods_orders
UNION ALL
SELECT 'goods_orders' AS table_name, 'ShipPostalCode' AS column_name, count(*) AS row_count, count(*) - count("ShipPostalCode") AS null_count, count(DISTINCT "ShipPostalCode") AS distinct_count FROM goods_orders
UNION ALL
SELECT 'goods_orders' AS table_name, 'ShipCountry' AS column_name, count(*) AS row_count, count(*) - count("ShipCountry") AS null_count, count(DISTINCT "ShipCountry") AS distinct_count FROM goods_orders
UNION ALL
SELECT 'goods_order_details' AS table_name, 'OrderID' AS column_name, count(*) AS row_count, count(*) - count("OrderID") AS null_count, count(DISTINCT "OrderID") AS distinct_count FROM goods_order_details
UNION ALL
SELECT 'goods_order_details' AS table_name, 'ProductID' AS column_name, count(*) AS row_count, count(*) - count("ProductID") AS null_count, count(DISTINCT "ProductID") AS distinct_count FROM goods_order_details
UNION ALL
SELECT 'goods_order_details' AS table_name, 'UnitPrice' AS column_name, count(*) AS row_count, count(*) - count("UnitPrice") AS null_count, count(DISTINCT "UnitPrice") AS distinct_count FROM goods_order_details
UNION ALL
SELECT 'goods_order_details' AS table_name, 'Quantity' AS column_name, count(*) AS row_count, count(*) - count("Quantity") AS null_count, count(DISTINCT "Quantity") AS distinct_count FROM goods_order_details
UNION ALL
SELECT 'goods_order_details' AS table_name, 'Discount' AS column_name, count(*) AS row_count, count(*) - count("Discount") AS null_count, count(DISTINCT "Discount") AS distinct_count FROM goods_order_details
