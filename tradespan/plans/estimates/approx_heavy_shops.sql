SELECT shop_id, count(*) AS approx_rows, (SELECT count(shop_id) FROM till_receipts) AS total_rows
FROM till_receipts
WHERE shop_id IS NOT NULL
GROUP BY shop_id
HAVING 100 * count(*) >= (SELECT count(shop_id) FROM till_receipts)
