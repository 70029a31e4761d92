, states AS (
  SELECT id AS company_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
         -- The largest of several, a null being the smallest.
         arg_max({'name': name, 'address': address, 'ibans': ibans},
                 [CAST(name IS NOT NULL AS VARCHAR), coalesce(name, ''), CAST(address IS NOT NULL AS VARCHAR), coalesce(address, ''),
                  CAST(ibans IS NOT NULL AS VARCHAR), coalesce(ibans, '')]) AS state
  FROM company_snapshots GROUP BY ALL
),
marked AS (
  SELECT *, lag(state) OVER in_time AS before FROM states WINDOW in_time AS (PARTITION BY company_id ORDER BY fetched_at)
)
SELECT company_id, state.name AS name, state.address AS address, state.ibans AS ibans, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY company_id ORDER BY fetched_at) AS valid_to
FROM marked WHERE before IS NULL OR before IS DISTINCT FROM state
