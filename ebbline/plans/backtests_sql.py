"""DuckDB SQL equivalents of the `backtests` queries. Pairwise metrics enumerate every pair, so they suit small tables."""

_EVALUABLE_SCORES = "(from scored_weeks where label in (0, 1) and isfinite(score))"
_FINITE_RISKS = "(from rider_risks where isfinite(risk))"

ROC_CURVES = f"""
select model, split, score as threshold,
       (sum(sum(label)) over downwards)::bigint as tp, (sum(sum(1 - label)) over downwards)::bigint as fp,
       tp / nullif(sum(sum(label)) over whole, 0) as tpr, fp / nullif(sum(sum(1 - label)) over whole, 0) as fpr
from {_EVALUABLE_SCORES}
group by model, split, score
window whole as (partition by model, split), downwards as (whole order by score desc)
"""


def _build_pairwise_auc_sql(keys: str) -> str:
    return f"""
select {keys}, avg((sign(churned.score - stayed.score) + 1) / 2) as auc
from (from {_EVALUABLE_SCORES} where label = 1) as churned join (from {_EVALUABLE_SCORES} where label = 0) as stayed using ({keys})
group by all
"""


MODEL_AUC = f"""
with areas as ({_build_pairwise_auc_sql("model, split")}),
sizes as (
    select model, split, count(*) filter (label = 1) as positives, count(*) filter (label = 0) as negatives
    from {_EVALUABLE_SCORES} group by all
)
select *, auc - max(auc) filter (model = 'logistic') over (partition by split) as auc_gain
from sizes left join areas using (model, split)
"""

WEEKLY_MODEL_AUC = f"""
select model, year, week, count(*) as n_rows, avg(label) as churn_share, avg(score) as mean_score,
       max(auc) as auc
from {_EVALUABLE_SCORES} left join ({_build_pairwise_auc_sql("model, split, year, week")}) using (model, split, year, week)
where split = 'test'
group by all
"""

YOUDEN_THRESHOLDS = f"""
select model, threshold, tpr, fpr, tpr - fpr as youden
from (
    select *, tp * max(fp) over (partition by model) - fp * max(tp) over (partition by model) as advantage
    from ({ROC_CURVES}) where split = 'train' and tpr is not null and fpr is not null
)
qualify row_number() over (partition by model order by advantage desc, threshold desc) = 1
"""

THRESHOLD_PREDICTIONS = f"""
select rider_id, year, week, model, split, label, score, threshold, (score > threshold)::int as predicted
from (select * replace (if(isfinite(score), score, null) as score) from scored_weeks)
left join ({YOUDEN_THRESHOLDS}) using (model)
"""

CONFUSION_MATRICES = f"""
select model, split,
       count(*) filter (label = 0 and predicted = 0) as tn, count(*) filter (label = 0 and predicted = 1) as fp,
       count(*) filter (label = 1 and predicted = 0) as fn, count(*) filter (label = 1 and predicted = 1) as tp,
       count(*) as n_rows, avg((label = predicted)::int) as accuracy, avg(label) as churn_share
from ({THRESHOLD_PREDICTIONS})
where label in (0, 1) and predicted is not null
group by all
"""

BASELINE_HAZARDS = f"""
with risk_sets as (
    select model, duration, (sum(count(*)) over later)::bigint as at_risk, count(*) filter (event) as events,
           sum(sum(exp(risk))) over later as risk_sum
    from {_FINITE_RISKS} where split = 'train' group by model, duration
    window later as (partition by model order by duration desc)
)
select *, sum(events / risk_sum) over (partition by model order by duration) as cumulative_hazard,
       exp(-cumulative_hazard) as baseline_survival
from risk_sets
"""

SURVIVAL_CURVES = f"""
with steps as (
    select model, week, coalesce(arg_max(cumulative_hazard, duration) filter (duration <= week), 0) as hazard
    from (select *, unnest(range(1, 120))::int as week from ({BASELINE_HAZARDS})) group by all
)
select model, rider_id, week, exp(-hazard * exp(risk)) as survival
from {_FINITE_RISKS} join steps using (model)
where split = 'test'
"""


def build_concordance_sql(risks_sql: str, keys: str) -> str:
    return f"""
with rounded as (select {keys}, duration, event, round(risk, 8) as risk from {risks_sql}),
pairs as (
    select {keys}, count(*) as n, count(*) filter (a.risk > b.risk) as won,
           count(*) filter (a.risk = b.risk) as drawn
    from rounded as a join rounded as b using ({keys})
    where a.event and (b.duration > a.duration or b.duration = a.duration and not b.event)
    group by all
)
select {keys}, riders, coalesce(n, 0) as comparable, coalesce(won, 0) as concordant, coalesce(drawn, 0) as tied,
       (won + drawn / 2) / n as concordance
from (select {keys}, count(*) as riders from rounded group by all) left join pairs using ({keys})
"""


CONCORDANCE = build_concordance_sql(_FINITE_RISKS, "model, split")

_LIFE_TABLES = f"""
select model, split, duration, count(*) filter (event) as events, count(*) filter (not event) as censored,
       sum(count(*)) over (partition by model, split order by duration desc) as at_risk
from {_FINITE_RISKS}
group by model, split, duration
"""

DYNAMIC_AUC = f"""
with life as ({_LIFE_TABLES}),
test as (
    select model, duration, event, round(risk, 8) as risk,
           (select coalesce(product(1 - censored / (at_risk - events)), 1) from life
            where life.model = rider.model and life.split = 'train' and life.duration <= rider.duration
              and censored > 0) as uncensored
    from {_FINITE_RISKS} as rider where split = 'test'
),
pairs as (
    select model, a.duration as churned_at, b.duration as seen_until, sum(1 / nullif(a.uncensored, 0)) as weight,
           sum((sign(a.risk - b.risk) + 1) / 2 / nullif(a.uncensored, 0)) as won
    from test as a join test as b using (model) where a.event and a.duration < b.duration group by all
),
weeks as (
    select model, week, count(*) filter (event and duration <= week) as cases,
           count(*) filter (duration > week) as controls,
           bool_or(event and duration <= week and uncensored = 0) as undefined
    from (select *, unnest(range(1, 119))::int as week from test) group by all
)
select model, week, cases, controls,
       (select sum(won) / sum(weight) from pairs
        where pairs.model = weeks.model and churned_at <= week and seen_until > week and not undefined) as auc
from weeks
"""

MEAN_DYNAMIC_AUC = f"""
with life as ({_LIFE_TABLES}),
weeks as (
    select *, (select coalesce(product(1 - events / at_risk), 1) from life
               where life.model = weekly.model and split = 'test' and duration <= week) as survival
    from ({DYNAMIC_AUC}) as weekly
)
select model, count(auc)::int as weeks_used,
       sum(auc * weight) / nullif(sum(weight) filter (auc is not null), 0) as mean_auc
from (select *, lag(survival, 1, 1) over (partition by model order by week) - survival as weight from weeks)
group by model
"""

FORECAST_ACCURACY = f"""
with life as ({_LIFE_TABLES}),
steps as (
    select model, time,
           coalesce(product(1 - censored / (at_risk - events)) filter (in_train and censored > 0), 1) as uncensored,
           coalesce(product(1 - events / at_risk) filter (in_train), 1) as common,
           coalesce(product(1 - events / at_risk) filter (split = 'test' and duration <= time), 1) as observed
    from (
        select *, split = 'train' and duration <= time as in_train
        from life
        join (select model, unnest(range(1, 120)) as time from life union select model, duration from life)
        using (model)
    )
    group by all
),
losses as (
    select curves.model, week, survival, now.observed, now.common, (duration > week)::int as stayed,
           case when duration > week then now.uncensored when event then own.uncensored else 'inf' end as chance
    from ({SURVIVAL_CURVES}) as curves
    join (select distinct model, rider_id, duration, event from {_FINITE_RISKS}) using (model, rider_id)
    join steps as now on now.model = curves.model and now.time = week
    join steps as own on own.model = curves.model and own.time = duration
)
select model, week, count(*) as riders, avg(survival) as predicted, max(observed) as observed,
       if(min(chance) > 0, avg(pow(stayed - survival, 2) / nullif(chance, 0)), null) as brier,
       if(min(chance) > 0, avg(pow(stayed - common, 2) / nullif(chance, 0)), null) as baseline_brier,
       1 - brier / nullif(baseline_brier, 0) as skill
from losses
group by model, week
"""

# Isotonic regression by the max-min formula: the fit at score s is max over a <= s of min over b >= s of mean(label[a..b]).
CALIBRATED_SCORES = """
with logged as (select * replace (if(isfinite(score), score, null) as score) from scored_weeks),
counts as (
    select model, score, count(*) as n, sum(label) as positives,
           sum(n) over upwards as running_n, sum(positives) over upwards as running_positives
    from logged where split = 'train' and label in (0, 1) and score is not null group by model, score
    window upwards as (partition by model order by score)
),
stretches as (
    select model, b.score,
           min((b.running_positives - a.running_positives + a.positives) / (b.running_n - a.running_n + a.n))
               over (partition by model, a.score order by b.score desc) as lowest
    from counts as a join counts as b using (model) where a.score <= b.score and a.positives > 0
),
mapping as (
    select model, score, coalesce(max(lowest), 0) as value
    from counts left join stretches using (model, score) group by all
)
select logged.*,
       coalesce(below.value + (above.value - below.value) * (logged.score - below.score) / (above.score - below.score),
                below.value, above.value) as probability
from logged
asof left join mapping as below on below.model = logged.model and logged.score >= below.score
asof left join mapping as above on above.model = logged.model and logged.score < above.score
"""
