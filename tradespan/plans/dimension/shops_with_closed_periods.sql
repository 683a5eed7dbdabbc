SELECT count(DISTINCT shop_id) AS shops_that_had_closed_periods FROM closures
