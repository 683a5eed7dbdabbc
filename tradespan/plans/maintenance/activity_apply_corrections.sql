SELECT shop_id, trans_date, n_trans, false AS corrected
FROM daily_volume ANTI JOIN final_corrections USING (shop_id, trans_date)
UNION ALL
SELECT shop_id, trans_date, n_trans, true FROM final_corrections WHERE change_type = 'upsert'
