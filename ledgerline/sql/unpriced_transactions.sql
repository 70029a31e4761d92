SELECT n.* FROM normalized n
WHERE n.currency IS NULL OR n.currency NOT IN (SELECT currency FROM rate_table)
