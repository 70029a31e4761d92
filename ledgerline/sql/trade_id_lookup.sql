SELECT * FROM normalized WHERE trade_id = (SELECT min(trade_id) FROM normalized)
