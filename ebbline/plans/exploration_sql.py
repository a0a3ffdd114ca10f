"""DuckDB SQL equivalents of the `exploration` queries."""

from ebbline.plans.panels_sql import (
    CLEANED_ACTIVITY,
    LABELLED_PANEL,
    PEER_DECILES,
    TENURE_PANEL,
    WEEKLY_VARIATION,
)

CLASS_COUNTS = "count(*) filter (label = 1) as churn_rows, count(*) filter (label = 0) as no_churn_rows"
_SHARES = (
    "churn_rows / count(*) as churn_share, no_churn_rows / count(*) as no_churn_share"
)
_ODDS = "churn_rows / nullif(no_churn_rows, 0) as churn_odds"

WEEKLY_CHURN_ODDS = f"""
select year, week, {CLASS_COUNTS}, {_ODDS}
from ({LABELLED_PANEL})
group by year, week
having churn_rows > 0 and no_churn_rows > 0
"""

CUSTOMER_CHURN_ODDS = f"""
with active as (
    select distinct o_custkey, o_orderdate::date - dayofweek(o_orderdate)::int as week_start
    from orders where o_custkey is not null and o_orderdate is not null
),
labelled as (
    select week_start, lead(week_start) over (partition by o_custkey order by week_start) as returned_on,
           if(returned_on is null, max(week_start) over () - week_start >= 78 * 7,
              returned_on - week_start > 78 * 7)::int as label
    from active where week_start < (select max(week_start) from active)
)
select week_start, {CLASS_COUNTS}, {_ODDS}
from labelled
group by week_start
having churn_rows > 0 and no_churn_rows > 0
"""

ACTIVITY_GAPS = f"""
with absences as (
    select rider_key,
           ((lead(week_start) over (partition by rider_key order by year, week) - week_start) // 7)::int as weeks
    from ({CLEANED_ACTIVITY})
),
lengths as (
    select weeks as gap_weeks, count(*) as gaps, count(distinct rider_key) as riders
    from absences where weeks is not null group by all
)
select *, (select avg((weeks > gap_weeks)::int) from absences) as share_longer, gap_weeks > 4 as is_churn
from lengths
"""

RIDER_LIFETIMES = f"""
select rider_key, min(week_start) as first_week, max(week_start) as last_week, max(tenure) as max_tenure,
       {CLASS_COUNTS}, count(next_week) filter (label = 1) as comebacks, churn_rows > 0 as ever_churned,
       coalesce(churn_rows / nullif(no_churn_rows, 0), 1) as churn_odds
from (select *, lead(week) over (partition by rider_key order by year, week) as next_week from ({TENURE_PANEL}))
group by rider_key
"""

CHURN_ODDS_BY_TENURE = f"""
select tenure, {CLASS_COUNTS}, churn_rows / count(*) as churn_share, {_ODDS}
from ({TENURE_PANEL})
group by tenure
order by tenure
limit 130
"""

CLASS_BOX_STATS = f"""
with measured as (
    from (select label, columns(['completed_deliveries', 'working_hours', 'tenure'])::double from ({TENURE_PANEL}))
    unpivot (x for measure in (completed_deliveries, working_hours, tenure))
),
boxes as (
    select measure, label, quantile_cont(x, 0.25) as q1, median(x) as median, quantile_cont(x, 0.75) as q3,
           round(q1 - 1.5 * (q3 - q1), 6) as low, round(q3 + 1.5 * (q3 - q1), 6) as high
    from measured group by measure, label
)
select measure, label, count(*) as n_rows, q1, median, q3,
       least(q1, min(x) filter (x between low and high)) as whisker_low,
       greatest(q3, max(x) filter (x between low and high)) as whisker_high,
       count(*) filter (x not between low and high) as outliers
from measured join boxes using (measure, label)
group by measure, label, q1, median, q3
"""

TENURE_HISTOGRAM = f"""
with panel as ({TENURE_PANEL}),
classes as (
    select label, (min(tenure) = max(tenure))::int as widened, 2 * min(tenure) - widened as twice_low,
           2 * (max(tenure) - min(tenure) + widened) as twice_span, median(tenure::double) as class_median
    from panel group by label
),
counts as (
    select label, least((2 * tenure - twice_low) * 150 // twice_span, 149) as bin, count(*) as n
    from panel join classes using (label) group by all
)
select label, bin::int as bin, (twice_low + twice_span * bin / 150) / 2 as bin_low,
       (twice_low + twice_span * (bin + 1) / 150) / 2 as bin_high, coalesce(n, 0) as n_rows, class_median
from (select *, unnest(range(150)) as bin from classes) left join counts using (label, bin)
"""

LOG_FEATURE_DENSITY = f"""
with measured as (
    select feature, label, x
    from ({TENURE_PANEL}) unpivot (x for feature in (log_sqr_orders_tenure, log_sqr_orders_working_hours))
),
classes as (
    select feature, label, count(*) as size, (min(x) = max(x))::int as widened, min(x) - widened / 2 as low,
           (max(x) - min(x) + widened) / 100 as width
    from measured group by feature, label
),
counts as (
    select feature, label, least(floor((x - low) / width), 99)::bigint as bin, count(*) as n
    from measured join classes using (feature, label) group by all
)
select feature, label, bin::int as bin, coalesce(n, 0) as n_rows, low + (bin + 0.5) * width as center,
       n_rows / (size * width) as density, center * (2 * label - 1) as plot_center,
       density * (2 * label - 1) + 0 as plot_density
from (select *, unnest(range(100)) as bin from classes) left join counts using (feature, label, bin)
"""

VARIATION_DENSITY = f"""
with measured as (
    select feature, label, change
    from ({WEEKLY_VARIATION}) unpivot (change for feature in (orders_variation, hours_variation, utr_variation))
    where change < 4
),
classes as (
    select feature, label, stddev_samp(change) * pow(count(*), -0.2) as bandwidth,
           min(change) - 3 * bandwidth as low, max(change) + 3 * bandwidth as high
    from measured group by feature, label having count(distinct change) > 1
),
grid as (
    select *, low + (high - low) * point / 199 as x from (select *, unnest(range(200))::int as point from classes)
)
select feature, label, point, x,
       avg(exp(-pow((x - change) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) as density, bandwidth
from grid join measured using (feature, label)
group by all
"""

CHURN_SHARES = f"""
with labelled as ({LABELLED_PANEL}), panel as ({TENURE_PANEL})
select section, level, {CLASS_COUNTS}, {_SHARES}
from (
    select 'all' as section, 'all' as level, label from labelled
    union all select 'week', printf('%d-%02d', year, week), label from labelled
    union all select 'country', country_code, label from panel
    union all select 'batch', batch_number::varchar, label from panel
)
group by section, level
"""

FEATURE_SHARES = f"""
with panel as (from ({TENURE_PANEL}) join ({PEER_DECILES}) using (rider_key, year, week))
select section, level, {CLASS_COUNTS}, {_SHARES}, {_ODDS}
from (select label, tenure, decile from panel) unpivot (level for section in (tenure, decile))
group by section, level
"""

RIDER_LEDGER = f"""
with panel as (select rider_key, year * 100 + week as period, city_id, label from ({LABELLED_PANEL})),
every_week as (
    select *, last_value(city_id ignore nulls) over earlier as last_city,
           last_value(label ignore nulls) over earlier as last_label
    from (select distinct rider_key, unnest((select list(distinct period) from panel)) as period from panel)
    left join panel using (rider_key, period)
    window earlier as (partition by rider_key order by period rows between unbounded preceding and 1 preceding)
),
entries as (
    select *, city = city_id as works_here, city = home as belongs_here
    from (select *, if(last_label = 0, last_city, null) as home, unnest(list_distinct([city_id, home])) as city
          from every_week)
)
select city as city_id, (period // 100)::int as year, (period % 100)::int as week,
       count(*) filter (belongs_here) as opening,
       count(*) filter (works_here and last_label is null) as joined,
       count(*) filter (works_here and last_label = 1) as returned,
       count(*) filter (works_here and not belongs_here) as moved_in,
       count(*) filter (belongs_here and not works_here) as moved_out,
       count(*) filter (works_here and label = 1) as churned,
       count(*) filter (works_here and label = 0 or label is null) as closing,
       count(*) filter (works_here) as active,
       count(*) filter (label is null) as paused
from entries
group by city, period
"""
