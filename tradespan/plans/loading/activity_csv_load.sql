SELECT line_id, shop_id, trans_date, n_trans FROM csv_lines WHERE reason IS NULL
