"""DuckDB SQL equivalents of the `classifiers` queries that need no random sampling or model fitting."""

from ebbline.plans.exploration_sql import CLASS_COUNTS
from ebbline.plans.panels_sql import TENURE_PANEL

_BALANCED_PANEL = f"""
with panel as ({TENURE_PANEL}),
churners as (
    select rider_key, {CLASS_COUNTS}, coalesce(churn_rows / nullif(no_churn_rows, 0), 1) as odds
    from panel group by rider_key having churn_rows > 0
)
from panel join churners using (rider_key)
where odds > (select quantile_cont(odds, 0.2) + 1e-12 from churners)
"""

BALANCED_ROWS = f"select rider_key, year, week, label, odds from ({_BALANCED_PANEL})"

BALANCING_FUNNEL = f"""
with panel as (
    select rider_key, label,
           coalesce(sum(label) over rider / nullif(sum(1 - label) over rider, 0), 1) as odds
    from ({TENURE_PANEL}) window rider as (partition by rider_key)
)
select step, rule, count(distinct rider_key) as riders_left, count(*) as rows_left, avg(label) as churn_share,
       min(odds) as lowest_odds
from (
    select 0 as step, 'unbalanced' as rule, * from panel
    union all select 1, 'never_churned', * from panel where odds > 0
    union all select 2, 'low_odds', rider_key, label, odds from ({BALANCED_ROWS})
)
group by all
"""

CATEGORY_LEVELS = f"""
select category, level, category || '_' || level as name,
       (row_number() over (order by list_position(['country_code', 'city_id', 'batch_number'], category), level)
        - 1)::int as slot,
       count(*) as n_rows
from (select columns(['country_code', 'city_id', 'batch_number'])::varchar from ({_BALANCED_PANEL}))
unpivot (level for category in (country_code, city_id, batch_number))
group by category, level
"""
