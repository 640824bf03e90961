-- Fate and row count of each channel combination.
, x_ca AS (
  SELECT order_type, order_source, order_method, count(*) AS rows,
         CASE WHEN bool_or(is_delivery) THEN 'delivery' WHEN bool_or(is_nonstop) THEN 'nonstop'
              WHEN bool_or(in_store) THEN 'in_store' ELSE 'other' END AS fate
  FROM x_chan_flags GROUP BY order_type, order_source, order_method
)
SELECT order_type, order_source, order_method, fate, rows,
       fate = 'in_store' OR (fate = 'other' AND NOT EXISTS (SELECT 1 FROM x_ca WHERE fate = 'in_store')) AS kept
FROM x_ca
