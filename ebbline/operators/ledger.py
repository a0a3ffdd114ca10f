"""A weekly ledger of rider counts per city: joined, returned, moved, paused and churned.

No per-rider rows are generated for inactive weeks. Each active week is counted once as a flow, and the balances are
running sums of the flows, over windows bounded by the number of calendar weeks.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbline.functions.calendar import period_number
from ebbline.operators.joins import union_by_name
from ebbline.operators.validation import ValidationError
from ebbline.schemas import PERIOD
from ebbline.storage.scratch import materialize

_FLOWS = ("joined", "returned", "moved_in", "moved_out", "churned")
_NET_FLOW = "joined + returned + moved_in - moved_out - churned"


def rider_ledger(
    labelled: DataFrame, entity: str, location: str = "city_id"
) -> DataFrame:
    """Return the `opening` and `closing` rider counts and the flows for each location and week that has riders.

    A rider is assigned to the location of their latest row, and churns at the end of a week with `label` 1. `active`
    riders have a row in the location that week, and `paused` riders are assigned to it but have no row in any
    location. Only weeks that occur in `labelled` are included.
    """
    window = Window.partitionBy(entity).orderBy(*PERIOD)
    lagged = labelled.withColumns(
        {"before": F.lag("label").over(window), "origin": F.lag(location).over(window)}
    )
    origin = F.expr("if(before = 0, origin, null) as origin")
    flows = materialize(
        lagged.groupBy(
            period_number().alias("period"), location, origin, "before", "label"
        ).count()
    )
    flows = flows.selectExpr(
        "*", f"if(before = 0 and origin is distinct from {location}, count, 0) as moved"
    )

    destination_flows = flows.selectExpr(
        location,
        "period",
        "count as active",
        "if(before is null, count, 0) as joined",
        "if(before = 1, count, 0) as returned",
        "moved as moved_in",
        "label * count as churned",
    )
    retained = flows.where("before = 0")
    origin_flows = retained.selectExpr(
        f"origin as {location}", "period", "moved as moved_out", "count as resumed"
    )
    locations = (
        flows.select(location)
        .distinct()
        .withColumn("weeks", flows.select(F.collect_set("period")).scalar())
    )
    week_spine = locations.selectExpr(location, "explode(weeks) as period")
    count_aggs = [
        F.expr(f"coalesce(sum({name}), 0) as {name}")
        for name in (*_FLOWS, "active", "resumed")
    ]
    return (
        union_by_name(destination_flows, origin_flows, week_spine)
        .groupBy(location, "period")
        .agg(*count_aggs)
        .withColumn(
            "closing",
            F.expr(f"sum({_NET_FLOW})").over(
                Window.partitionBy(location).orderBy("period")
            ),
        )
        .withColumn("opening", F.expr(f"closing - ({_NET_FLOW})"))
        .where("opening > 0 or active > 0")
        .selectExpr(
            location,
            "int(period div 100) as year",
            "int(period % 100) as week",
            "opening",
            *_FLOWS,
            "closing",
            "active",
            "opening - resumed as paused",
        )
    )


def validate_ledger_balance(ledger: DataFrame, location: str = "city_id") -> DataFrame:
    """Return the output of `rider_ledger` if it reconciles, or raise `ValidationError`.

    Each closing balance must match the opening balance plus net flow, the head count, and the next opening balance.
    """
    previous_closing = F.lag("closing", 1, 0).over(
        Window.partitionBy(location).orderBy(*PERIOD)
    )
    closing_checks = (
        f"closing = opening + {_NET_FLOW} and closing = active + paused - churned"
    )
    is_balanced = F.expr(
        f"{closing_checks} and opening = carried and least(closing, paused) >= 0"
    )
    invalid_rows = ledger.withColumn("carried", previous_closing).where(
        ~is_balanced.eqNullSafe(True)
    )
    first_invalid_row = invalid_rows.agg(F.min(F.struct("*"))).first()[0]
    if first_invalid_row is not None:
        raise ValidationError(
            f"the ledger does not balance at {first_invalid_row.asDict()}"
        )
    return ledger
