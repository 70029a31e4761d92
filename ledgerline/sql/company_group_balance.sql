, listed AS (SELECT DISTINCT company_id, iban FROM company_accounts WHERE iban <> ''),
linked AS (SELECT DISTINCT a.company_id AS a, b.company_id AS b FROM listed a JOIN listed b USING (iban)),
members AS (
  WITH RECURSIVE reached AS (
    SELECT a AS company_id, b FROM linked
    UNION
    SELECT r.company_id, l.b FROM reached r JOIN linked l ON r.b = l.a
  )
  SELECT company_id, min(b) AS group_id FROM reached GROUP BY company_id
),
owned AS (SELECT DISTINCT iban, group_id FROM listed JOIN members USING (company_id)),
flows AS (
  SELECT receiver AS iban, eur_amount AS income, 0 AS expenses FROM priced_payments
  UNION ALL SELECT payer, 0, eur_amount FROM priced_payments
),
sums AS (
  SELECT group_id, coalesce(sum(income), 0) AS income, coalesce(sum(expenses), 0) AS expenses
  FROM owned LEFT JOIN flows USING (iban) GROUP BY group_id
)
SELECT group_id, (SELECT count(*) FROM members m WHERE m.group_id = s.group_id) AS companies,
       (SELECT count(*) FROM owned o WHERE o.group_id = s.group_id) AS accounts, income, expenses, income - expenses AS balance
FROM sums s
