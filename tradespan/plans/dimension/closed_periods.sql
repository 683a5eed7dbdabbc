SELECT * FROM closures
