-- Rows and spellings each current former-staff name removes.
, x_m_tx AS (
  SELECT norm_staff AS name, staff, count(*) AS n FROM x_norm_tx GROUP BY ALL
), x_m_fee AS (
  SELECT list_transform([staff], @NORM@)[1] AS name, staff, count(*) AS n FROM p_fee GROUP BY ALL
)
SELECT c.name,
       coalesce((SELECT sum(n) FROM x_m_tx t WHERE t.name = c.name), 0)::BIGINT AS tx_rows,
       coalesce((SELECT sum(n) FROM x_m_fee f WHERE f.name = c.name), 0)::BIGINT AS fee_lines,
       coalesce((SELECT list_sort(list_distinct(list(s.staff))) FROM
                 (SELECT staff FROM x_m_tx t WHERE t.name = c.name UNION SELECT staff FROM x_m_fee f WHERE f.name = c.name) s),
                []::VARCHAR[]) AS raw_spellings
FROM x_current_names c
