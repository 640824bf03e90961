-- Weekly notes with a recheck, beside the week of the recheck.
SELECT n.week_start, n.staff, n.recommendation, n.recheck_week, l.speed_tier AS later_speed_tier,
       l.acq_tier AS later_acq_tier, l.recommendation AS later_recommendation,
       CASE WHEN n.recommendation = 'improve_both' THEN false ELSE l.recommendation = 'formal_plan' END AS escalate
FROM (SELECT *, (week_start + CASE recommendation WHEN 'formal_plan' THEN 14 ELSE 7 END)::DATE AS recheck_week
      FROM weekly_scorecard WHERE recommendation IN ('improve_both', 'formal_plan')) n
LEFT JOIN weekly_scorecard l ON l.staff = n.staff AND l.week_start = n.recheck_week
