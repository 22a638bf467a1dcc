WITH RECURSIVE memberships AS (
    SELECT DISTINCT customer_id, customer_unique_id FROM raw_customers WHERE customer_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.customer_id AS here, b.customer_id AS there
    FROM memberships a JOIN memberships b USING (customer_unique_id)
), reachable(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM memberships
    UNION
    SELECT customer_id, there FROM reachable JOIN links ON reached = here
), members AS (
    SELECT customer_id, min(reached) AS group_id FROM reachable GROUP BY ALL
), sizes AS (
    SELECT group_id, count(DISTINCT customer_id) AS group_accounts,
        count(DISTINCT customer_unique_id) AS group_buyer_ids
    FROM members JOIN memberships USING (customer_id)
    GROUP BY ALL
)
FROM members JOIN sizes USING (group_id)
