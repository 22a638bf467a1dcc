FROM raw_sellers
UNION ALL
SELECT cell['seller_id'], cell['seller_zip_code_prefix'], cell['seller_city'], cell['seller_state'],
    modified_at, file_path
FROM landed
WHERE table_name = 'sellers'
