SELECT DISTINCT account, interaction_country
FROM (
  SELECT payer AS account, country_receiver AS interaction_country FROM enriched
  UNION
  SELECT receiver AS account, country_payer AS interaction_country FROM enriched
) AS pairs
ORDER BY account NULLS LAST, interaction_country
