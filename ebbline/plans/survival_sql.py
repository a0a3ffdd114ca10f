"""DuckDB SQL equivalents of the plans in `survival` that need no random sampling or model training."""

from ebbline.plans.backtests_sql import build_concordance_sql
from ebbline.plans.panels_sql import TENURE_PANEL
from ebbline.schemas import COVARIATES

SURVIVAL_TABLE = f"""
with panel as ({TENURE_PANEL}),
outcomes as (select rider_key, max(tenure) as duration, bool_or(label = 1) as event from panel group by all),
early as (
    select rider_key, sum(completed_deliveries)::bigint as completed_deliveries,
           sum(cancelled_deliveries)::bigint as cancelled_deliveries,
           avg(avg_distance_pickup_to_vendor_m) as avg_distance_pickup_to_vendor_m,
           sum(working_hours) as working_hours, sum(stacked_orders)::bigint as stacked_orders,
           sum(rider_delivery_time) as rider_delivery_time, sum(late_shift_ratio) as late_shift_ratio
    from panel where tenure <= 2 group by all
)
select *, pow(completed_deliveries, 2) + pow(working_hours, 2) as sqr_orders_working_hours,
       ln(sqr_orders_working_hours) as log_sqr_orders_working_hours
from outcomes join early using (rider_key)
where duration < (select max(duration) - 3 from outcomes)
"""

_SEGMENTED = f"""
select rider_key, duration, effort,
       case when effort <= quantile_cont(effort, 0.25) over () then 25
            when effort <= quantile_cont(effort, 0.5) over () then 50
            when effort <= quantile_cont(effort, 0.75) over () then 75 else 100 end as segment
from (select *, round(sqr_orders_working_hours, 6) as effort from ({SURVIVAL_TABLE}))
"""

EARLY_EFFORT_QUARTILES = f"select rider_key, effort, segment from ({_SEGMENTED})"


def _build_retention_sql(riders: str) -> str:
    return f"""
select segment, duration, count(*) as riders,
       (sum(count(*)) over (partition by segment order by duration desc))::bigint as retained,
       retained / sum(count(*)) over (partition by segment) as retention
from ({riders})
group by segment, duration
"""


RETENTION_CURVE = f"""
select * exclude (segment) from ({_build_retention_sql(f"select *, 0 as segment from ({SURVIVAL_TABLE})")})
"""
RETENTION_BY_QUARTILE = _build_retention_sql(_SEGMENTED)


def _build_kaplan_meier_sql(riders: str) -> str:
    return f"""
with life as (
    select city_id, duration,
           (sum(count(*)) over (partition by city_id order by duration desc))::bigint as at_risk,
           count(*) filter (event) as events, count(*) filter (not event) as censored
    from ({riders}) group by city_id, duration
),
curve as (
    select *, product(1 - events / at_risk) over so_far as survival,
           sum(events / nullif(at_risk * (at_risk - events), 0)) over so_far as greenwood
    from life window so_far as (partition by city_id order by duration)
)
select * exclude (greenwood, spread), pow(survival, exp(spread)) as lower_95,
       pow(survival, exp(-spread)) as upper_95
from (select *, if(survival in (0, 1), 0, 1.959964 * sqrt(greenwood) / abs(ln(survival))) as spread from curve)
"""


KAPLAN_MEIER = f"""
select * exclude (city_id) from ({_build_kaplan_meier_sql(f"select *, 0 as city_id from ({SURVIVAL_TABLE})")})
"""

_FIRST_CITIES = f"select rider_key, first(city_id order by year, week) as city_id from ({TENURE_PANEL}) group by all"
KAPLAN_MEIER_BY_CITY = _build_kaplan_meier_sql(
    f"from ({SURVIVAL_TABLE}) join ({_FIRST_CITIES}) using (rider_key)"
)

_CARD_RISKS = f"""
select model, rider_key, duration, event,
       coalesce(sum(weight * (case feature {" ".join(f"when '{name}' then {name}" for name in COVARIATES)} end
                              - center) / nullif(spread, 0))
                filter (isfinite(weight) and isfinite(center) and isfinite(spread)), 0) as risk
from ({SURVIVAL_TABLE}), hazard_models
group by all
"""

SCORE_CARD_RISKS = (
    f"select model, rider_key, risk, exp(risk) as relative_hazard from ({_CARD_RISKS})"
)

SCORE_CARD_RANKING = f"""
select model, riders, comparable, concordance,
       (row_number() over (order by concordance desc nulls last, model))::int as position
from ({build_concordance_sql(f"({_CARD_RISKS})", "model")})
"""
