FROM raw_category_translation
UNION ALL
SELECT cell['product_category_name'], cell['product_category_name_english'], modified_at, file_path
FROM landed
WHERE table_name = 'category_translation'
