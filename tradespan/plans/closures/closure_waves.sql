WITH RECURSIVE located AS (
    SELECT row_number() OVER (ORDER BY closed_from, shop_id) AS id, district_id, closures.*
    FROM closures JOIN shops USING (shop_id)
    WHERE district_id IS NOT NULL
),
links AS (
    SELECT a.id AS one, b.id AS other
    FROM located a JOIN located b USING (district_id)
    WHERE abs(a.closed_from - b.closed_from) <= 7 AND abs(a.closed_to - b.closed_to) <= 7
),
reachable AS (
    SELECT id, id AS reached FROM located
    UNION
    SELECT id, other FROM reachable JOIN links ON one = reached
)
SELECT district_id, min(closed_from) AS first_day, arg_min(shop_id, id) AS first_shop_id, max(closed_to) AS last_day,
       count(*) AS n_closures, count(DISTINCT shop_id) AS n_shops
FROM located JOIN (SELECT id, min(reached) AS wave FROM reachable GROUP BY id) USING (id)
GROUP BY district_id, wave
HAVING count(*) > 1
