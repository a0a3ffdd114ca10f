"""DuckDB SQL for the expected output tables of `streams` after all input has been processed."""

from ebbline.plans.backtests_sql import THRESHOLD_PREDICTIONS
from ebbline.plans.panels_sql import FINITE_WEEKS, LABELLED_PANEL, NEWEST_FIRST

CURRENT_VERSIONS = f"""
from ({FINITE_WEEKS})
where rider_id is not null
qualify row_number() over (partition by rider_id, year, week order by {NEWEST_FIRST}) = 1
"""

WEEKLY_ACTIVITY = """
select year, week, coalesce(city_id, 0) as city_id, count(*) as n_rows,
       count(*) filter (completed_deliveries > 0) as active_rows,
       sum(completed_deliveries)::bigint as deliveries, avg(completed_deliveries) as mean_deliveries,
       max(exported_at) as last_exported_at
from (select distinct * from rider_weeks)
group by all
"""

CHURN_EVENTS = f"""
select rider_key, year, week, week_start, returned_on, ((returned_on - week_start) // 7)::int as gap_weeks
from (
    select *, lead(week_start) over (partition by rider_key order by year, week) as returned_on
    from ({LABELLED_PANEL})
)
where label = 1
"""

SCORE_COUNTS = f"""
select model, split, year, week, count(*) as n_rows, count(*) - count(score) as failed,
       count(*) filter (predicted = 1) as alerts,
       count(score) filter (label is null or label not in (0, 1)) as unlabelled,
       count(*) filter (label = 1 and predicted = 1) as tp, count(*) filter (label = 0 and predicted = 1) as fp,
       count(*) filter (label = 1 and predicted = 0) as fn, count(*) filter (label = 0 and predicted = 0) as tn
from ({THRESHOLD_PREDICTIONS})
where threshold is not null
group by all
"""
