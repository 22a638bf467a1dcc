FROM raw_products
UNION ALL
SELECT cell['product_id'], cell['product_category_name'], cell['product_photos_qty'],
    cell['product_weight_g'], cell['product_length_cm'], cell['product_height_cm'],
    cell['product_width_cm'], modified_at, file_path
FROM landed
WHERE table_name = 'products'
