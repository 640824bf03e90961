-- Names each list version added or removed against the next lower version.
, x_v AS (
  SELECT version, committed_at, lag(version) OVER (ORDER BY version) AS prev_version FROM exclusion_lists
), x_n AS (
  SELECT DISTINCT version, list_transform([n], @NORM@)[1] AS name
  FROM (SELECT version, unnest(former_staff) AS n FROM exclusion_lists)
)
SELECT v.version, n.name, 'added' AS change, v.committed_at
FROM x_v v JOIN x_n n ON n.version = v.version
WHERE NOT EXISTS (SELECT 1 FROM x_n p WHERE p.version = v.prev_version AND p.name = n.name)
UNION ALL
SELECT v.version, p.name, 'removed', v.committed_at
FROM x_v v JOIN x_n p ON p.version = v.prev_version
WHERE NOT EXISTS (SELECT 1 FROM x_n n WHERE n.version = v.version AND n.name = p.name)
