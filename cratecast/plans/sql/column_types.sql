-- The Spark type of each profiled column.
SELECT unnest(names) AS column_name, data_type, data_type IN ('bigint', 'int', 'double') AS is_numeric
FROM (VALUES
    ('bigint', ['customer_id', 'product_id', 'order_id', 'region_id', 'zone_id', 'custom_zone', 'items_last_week']),
    ('int', ['num_deliver_per_week', 'num_visit_per_week', 'week', 'label']),
    ('double', ['items', 'payment', 'y', 'x', 'size', 'items_roll4_mean']),
    ('timestamp_ntz', ['purchase_date']),
    ('string', ['customer_type', 'brand', 'category', 'sub_category', 'segment', 'package'])
) kinds(data_type, names)
