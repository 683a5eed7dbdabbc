SELECT shop_id, status, min(effective_date) AS valid_from, valid_to
FROM (
    SELECT r.*, coalesce(min(other.effective_date) - 1, DATE '9999-12-31') AS valid_to
    FROM final_reports r
    LEFT JOIN final_reports other
      ON other.shop_id = r.shop_id AND other.effective_date > r.effective_date
     AND other.status IS DISTINCT FROM r.status
    GROUP BY r.shop_id, r.effective_date, r.status
)
GROUP BY shop_id, status, valid_to
