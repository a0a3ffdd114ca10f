"""DuckDB SQL equivalents of the plans in `panels`."""

from ebbline.schemas import (
    COMPONENT_INPUTS,
    MEASURES,
    MINMAX_FEATURES,
    VARIATION_FEATURES,
)

MEASURE_LIST = ", ".join(MEASURES)

NEWEST_FIRST = ", ".join(
    f"{name} desc nulls last"
    for name in ("exported_at", *MEASURES, "batch_number", "city_id", "country_code")
)

IS_FULL_WEEK = "week between 1 and 53 and not (year = 2021 and week = 53 or year = 2022 and week = 52)"

WEEK_START = "make_date(year, 1, 1) + ((7 - dayofweek(make_date(year, 1, 1))) % 7 + 7 * (week - 1))::int"

FINITE_WEEKS = f"""
select * replace ({", ".join(f"if(isfinite({name}), {name}, null) as {name}" for name in MEASURES)})
from rider_weeks
"""


def build_loaded_sql(weeks: str, lookup: str) -> str:
    return f"""
select sha256(rider_id::varchar) as rider_key, year, week, country_code, city_id, batch_number,
       {MEASURE_LIST}, exported_at
from ({weeks}) join ({lookup}) using (rider_id)
"""


def _build_complete_weeks_sql(loaded: str) -> str:
    return f"""
select * from ({loaded}) where {IS_FULL_WEEK}
qualify dense_rank() over (order by year desc, week desc) > 1
"""


def _build_latest_versions_sql(complete_weeks: str) -> str:
    return f"""
select * from ({complete_weeks})
qualify row_number() over (partition by rider_key, year, week order by {NEWEST_FIRST}) = 1
"""


def _build_cleaned_sql(loaded: str) -> str:
    return f"""
select rider_key, year, week, {WEEK_START} as week_start,
       coalesce(country_code, '0') as country_code, coalesce(city_id, 0) as city_id,
       case batch_number when 7 then 5 when 8 then 6 else batch_number end as batch_number,
       {", ".join(f"coalesce({name}, 0) as {name}" for name in MEASURES)}
from ({_build_latest_versions_sql(_build_complete_weeks_sql(loaded))})
where completed_deliveries > 0 and batch_number is not null
"""


def build_labelled_sql(loaded: str) -> str:
    return f"""
select * exclude (returned_on, horizon),
       (if(returned_on is null, horizon - week_start >= 28, returned_on - week_start > 28))::int as label,
       if(label = 1, 'churn', 'no_churn') as churn_condition
from (
    select *, lead(week_start) over (partition by rider_key order by year, week) as returned_on,
           max(week_start) over () as horizon
    from ({_build_cleaned_sql(loaded)})
)
"""


def build_tenure_panel_sql(labelled: str) -> str:
    return f"""
select * exclude (churn_condition),
       ((week_start - min(week_start) over (partition by rider_key)) // 7)::int as tenure,
       pow(completed_deliveries, 2) + pow(working_hours, 2) as sqr_orders_working_hours,
       pow(completed_deliveries, 2) + pow(tenure, 2) as sqr_orders_tenure,
       ln(sqr_orders_working_hours) as log_sqr_orders_working_hours,
       ln(sqr_orders_tenure) as log_sqr_orders_tenure
from ({labelled})
where not (year = 2020 and week < 11)
"""


LOADED_ACTIVITY = build_loaded_sql(FINITE_WEEKS, "from rider_first_orders")
COMPLETE_WEEKS = _build_complete_weeks_sql(LOADED_ACTIVITY)
LATEST_COMPLETE_VERSIONS = _build_latest_versions_sql(COMPLETE_WEEKS)
CLEANED_ACTIVITY = _build_cleaned_sql(LOADED_ACTIVITY)
LABELLED_PANEL = build_labelled_sql(LOADED_ACTIVITY)
TENURE_PANEL = build_tenure_panel_sql(LABELLED_PANEL)

_EARLIER_WEEKS = f"""
{FINITE_WEEKS} where exported_at <= (select max(exported_at) - interval 28 days from rider_weeks)
"""

LABEL_CHANGES = f"""
select rider_key, year, week,
       case when earlier.label is null then 'inserted'
            when later.label is null then 'deleted'
            else 'relabelled' end as change,
       earlier.label as old_label, later.label as new_label
from ({build_labelled_sql(build_loaded_sql(_EARLIER_WEEKS, "from rider_first_orders"))}) as earlier
full join ({LABELLED_PANEL}) as later using (rider_key, year, week)
where earlier.label is distinct from later.label
"""

_VARIATIONS = ", ".join(
    f"""if(lag(label) over history = 0 and isfinite({source} / nullif(lag({source}) over history, 0)),
           {source} / lag({source}) over history - 1, 999) as {name}"""
    for name, source in VARIATION_FEATURES.items()
)


def build_variation_sql(panel: str) -> str:
    return f"""
select rider_key, year, week, label, {_VARIATIONS}
from ({panel})
window history as (partition by rider_key order by year, week)
"""


WEEKLY_VARIATION = build_variation_sql(TENURE_PANEL)

ROLLING_MEAN_DELIVERIES = f"""
select rider_key, year, week, completed_deliveries,
       (count(*) over recent)::int as rows_used, avg(completed_deliveries) over recent as rolling_mean
from ({TENURE_PANEL})
window recent as (partition by rider_key order by year, week rows 2 preceding)
"""

CITY_WEEK_PERCENTILES = f"""
select year, week, city_id, count(*) as riders,
       {", ".join(f"quantile_cont(completed_deliveries::double, 0.{k}) as p{k}0" for k in range(1, 10))}
from ({TENURE_PANEL})
group by all
"""


def build_deciles_sql(panel: str) -> str:
    return f"""
with panel as ({panel}),
peers as (
    select year, week, city_id, count(*) - 1 as span, list_sort(list(completed_deliveries)) as sorted
    from panel group by all
),
cuts as (
    select year, week, city_id,
           [sorted[k * span // 10 + 1] * (10 - k * span % 10)
            + coalesce(sorted[k * span // 10 + 2], 0) * (k * span % 10) for k in range(1, 10)] as tenfold
    from peers
)
select rider_key, year, week, city_id, completed_deliveries,
       (1 + len([cut for cut in tenfold if cut < 10 * completed_deliveries]))::int as decile
from panel join cuts using (year, week, city_id)
"""


PEER_DECILES = build_deciles_sql(TENURE_PANEL)

_STANDARDIZED = ", ".join(
    f"coalesce(({name} - avg({name}) over ()) / nullif(stddev_pop({name}) over (), 0), 0) as z_{name}"
    for name in COMPONENT_INPUTS
)
STANDARDIZED_FEATURES = (
    f"select rider_key, year, week, {_STANDARDIZED} from ({TENURE_PANEL})"
)

_MINMAX = ", ".join(
    f"""coalesce(({source} - min({source}) over ())
                 / nullif(max({source}) over () - min({source}) over (), 0), 0) as {name}"""
    for name, source in MINMAX_FEATURES.items()
)
MINMAX_FEATURE_PANEL = f"select rider_key, year, week, {_MINMAX} from ({TENURE_PANEL})"
