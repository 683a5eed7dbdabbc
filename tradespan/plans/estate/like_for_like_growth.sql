WITH whole_months AS (
    SELECT shop_id, date_trunc('month', trans_date)::DATE AS month_start, sum(n_trans) AS n_trans
    FROM daily_volume JOIN periods USING (shop_id)
    WHERE status = 'open' AND valid_from <= date_trunc('month', trans_date) AND last_day(trans_date) <= valid_to
    GROUP BY ALL
),
comparable AS (
    SELECT this.month_start, this.n_trans, earlier.n_trans AS n_trans_before
    FROM whole_months this
    JOIN whole_months earlier
      ON earlier.shop_id = this.shop_id AND earlier.month_start + INTERVAL 1 YEAR = this.month_start
)
SELECT month_start, count(n_trans) AS n_shops, coalesce(sum(n_trans), 0)::BIGINT AS volume,
       coalesce(sum(n_trans_before), 0)::BIGINT AS volume_year_before,
       CASE WHEN volume_year_before > 0 THEN volume / volume_year_before END AS growth_ratio
FROM (SELECT make_date(2022, month, 1) AS month_start FROM range(1, 13) t(month))
LEFT JOIN comparable USING (month_start)
GROUP BY month_start
