"""DuckDB SQL equivalents of the plans in `quality`."""

from ebbline.plans.panels_sql import (
    CLEANED_ACTIVITY,
    COMPLETE_WEEKS,
    FINITE_WEEKS,
    IS_FULL_WEEK,
    LATEST_COMPLETE_VERSIONS,
    LOADED_ACTIVITY,
    MEASURE_LIST,
    TENURE_PANEL,
    WEEK_START,
)
from ebbline.schemas import MEASURES, PERIOD

REPEATED_KEYS = f"""
select rider_id, year, week, count(*) as n_rows,
       count(distinct row(country_code, city_id, batch_number, {MEASURE_LIST})) as versions,
       count(distinct exported_at) as exports,
       min(exported_at) as first_exported_at, max(exported_at) as last_exported_at
from ({FINITE_WEEKS})
where rider_id is not null
group by all
having count(*) > 1
"""

LOOKUP_COVERAGE = f"""
with observed as (
    select rider_id, count(*) as n,
           min({WEEK_START}) filter (completed_deliveries > 0 and {IS_FULL_WEEK}) as first_active
    from rider_weeks where rider_id is not null group by all
),
listed as (select rider_id, count(*) as n, min(first_order) as first_order from rider_first_orders group by all)
select rider_id, coalesce(observed.n, 0) as activity_rows, coalesce(listed.n, 0) as lookup_rows,
       activity_rows * lookup_rows as loaded_rows,
       case when lookup_rows = 0 then 'no_lookup' when activity_rows = 0 then 'no_activity'
            when lookup_rows > 1 then 'multiplied' else 'matched' end as status,
       first_order, first_active, (first_order - first_active)::int as days_off
from observed full join listed using (rider_id)
"""

_STEPS = {
    "loaded": LOADED_ACTIVITY,
    "stub_weeks": f"from ({LOADED_ACTIVITY}) where {IS_FULL_WEEK}",
    "latest_week": COMPLETE_WEEKS,
    "repeated_keys": LATEST_COMPLETE_VERSIONS,
    "inactive": f"from ({LATEST_COMPLETE_VERSIONS}) where completed_deliveries > 0",
    "no_batch": CLEANED_ACTIVITY,
    "warm_up": TENURE_PANEL,
}
_STEP_SIZES = " union all ".join(
    f"""select {step} as step, '{rule}' as rule, count(*) as rows_left,
               count(distinct rider_key) as riders_left from ({query})"""
    for step, (rule, query) in enumerate(_STEPS.items())
)
CLEANING_FUNNEL = f"""
select *, coalesce(lag(rows_left) over (order by step) - rows_left, 0) as rows_dropped from ({_STEP_SIZES})
"""

_PROFILES = " union all ".join(
    f"""select '{stage}' as stage, '{name}' as column_name, count(*) as n_rows, count(x) as n_values,
               avg(x) as mean, stddev_samp(x) as std, min(x) as minimum, quantile_cont(x, 0.25) as p25,
               quantile_cont(x, 0.5) as p50, quantile_cont(x, 0.75) as p75, max(x) as maximum
        from (select {name}::double as x from {stage})"""
    for stage in ("loaded", "cleaned")
    for name in (*PERIOD, *MEASURES)
)
COLUMN_PROFILES = (
    f"with loaded as ({LOADED_ACTIVITY}), cleaned as ({CLEANED_ACTIVITY}) {_PROFILES}"
)

NULL_COUNTS = f"""
select column_name, missing, missing / (select nullif(count(*), 0) from rider_weeks) as missing_share,
       (row_number() over (order by missing desc, column_name))::int as position
from (select count(*) - count(columns(*)) from ({FINITE_WEEKS}))
unpivot (missing for column_name in (columns(*)))
"""

WEEKLY_MEAN_DELIVERIES = """
select year, week, count(*) as n_rows, count(completed_deliveries) as n_values,
       avg(completed_deliveries) as mean_deliveries
from rider_weeks
group by all
"""
