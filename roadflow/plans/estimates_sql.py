"""DuckDB reference SQL for the exact summaries. Estimates are tested against bounds instead."""

from roadflow.plans.study_sql import USABLE_TRAFFIC

SUMMER_DAILY_TRAFFIC = f"""
SELECT point_id, year, sum(mdt * n_days) FILTER (month IN (6, 7, 8)) / 92 AS summer_mdt,
    if(count(*) = 12, sum(mdt * n_days) / sum(n_days), NULL) AS annual_mdt,
    summer_mdt / nullif(annual_mdt, 0) AS summer_ratio
FROM (SELECT *, day(last_day(make_date(year, month, 1))) AS n_days FROM ({USABLE_TRAFFIC}))
GROUP BY point_id, year HAVING count(*) FILTER (month IN (6, 7, 8)) = 3
"""
