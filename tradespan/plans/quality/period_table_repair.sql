WITH usable AS (
    SELECT * FROM declared_periods WHERE shop_id IS NOT NULL AND valid_from <= valid_to AND status IN ('open', 'closed')
),
winners AS (
    SELECT shop_id, day, first(status ORDER BY valid_from DESC, period_id DESC) AS status
    FROM (SELECT DISTINCT shop_id, unnest([valid_from, valid_to + 1]) AS day FROM usable) JOIN usable USING (shop_id)
    WHERE day BETWEEN valid_from AND valid_to
    GROUP BY shop_id, day
)
SELECT shop_id, status, day AS valid_from,
       coalesce(lead(day) OVER (PARTITION BY shop_id ORDER BY day) - 1, DATE '9999-12-31') AS valid_to
FROM (SELECT * FROM winners QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY shop_id ORDER BY day))
