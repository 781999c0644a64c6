SELECT * FROM (VALUES
    ('report_product_sales', 'Product'),
    ('report_customer_sales', 'Customer'),
    ('report_time_sales', 'Month'),
    ('report_store_sales', 'Store'),
    ('report_supplier_sales', 'Supplier'),
    ('report_product_quality', 'Quality')
) AS marts (report, label)
