WITH RECURSIVE purchases AS (
    SELECT DISTINCT user_id, item_id
    FROM behavior_events WHERE behavior = 'buy' AND user_id IS NOT NULL AND item_id IS NOT NULL
),
users AS (SELECT count(DISTINCT user_id) FROM purchases),
owned AS (
    SELECT DISTINCT user_id, []::BIGINT[] AS items FROM purchases
    UNION ALL
    SELECT user_id, list_append(items, item_id)
    FROM owned JOIN purchases USING (user_id)
    WHERE len(items) = 0 OR item_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, item_id) >= greatest(2, (FROM users) / 10000)
),
sets AS (SELECT items, count(*) AS buyers FROM owned GROUP BY items),
rules AS (SELECT *, unnest(items) AS item_id FROM sets WHERE len(items) > 1)
SELECT array_to_string(given.items, ',') AS given_items, item_id, rules.buyers,
    rules.buyers / given.buyers AS confidence, rules.buyers / given.buyers / (single.buyers / (FROM users)) AS lift
FROM rules
JOIN sets given ON given.items = [item FOR item IN rules.items IF item <> item_id]
JOIN sets single ON single.items = [item_id]
