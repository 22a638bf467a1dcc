SELECT i.*, seller_state
FROM ${delivered_items} i JOIN ${clean_sellers} USING (seller_id)
