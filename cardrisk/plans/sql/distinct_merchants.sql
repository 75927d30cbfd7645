WITH {common} SELECT DISTINCT merchant_id FROM scored ORDER BY 1
