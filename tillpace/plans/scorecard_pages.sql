-- Formatted rows of both report pages (run with nobody excluded).
, x_pages AS (
  SELECT 'overall' AS view, * FROM s_overall
  UNION ALL
  SELECT 'peak', * FROM s_peak
)
SELECT view,
       CAST(row_number() OVER (PARTITION BY view ORDER BY speed_tier, acq_per_100 DESC, staff) AS INTEGER) AS position,
       replace(replace(replace(staff, '&', '&amp;'), '<', '&lt;'), '>', '&gt;') AS staff_html,
       CAST(txns AS VARCHAR) AS txns_text, avg_mmss AS avg_text,
       printf('%.1f%%', pct_within_target) AS pct_text, speed_tier,
       CAST(acquisitions AS VARCHAR) AS acq_text, printf('%.3f', acq_per_100) AS per100_text,
       printf('%.2f%%', conversion_rate * 100.0) AS conversion_text, acq_tier,
       @RECOMMENDATION@ AS action,
       CASE WHEN speed_tier = 'Green' AND acq_tier = 'High' THEN '#d5f5e3'
            WHEN speed_tier = 'Green' THEN '#e8f8f5'
            WHEN speed_tier = 'Yellow' AND acq_tier = 'High' THEN '#fcf3cf'
            WHEN speed_tier = 'Yellow' THEN '#fef5e7'
            WHEN speed_tier = 'Red' THEN '#f5b7b1' ELSE '#eceff1' END AS color
FROM x_pages
