"""Incremental updates of stored tables from new, late-arriving and restated rows.

Each batch has a tag. Every affected table is written once under that tag, in a fixed order, so an interrupted
update can be completed by rerunning it before the next batch. Tables are sorted by week, and a batch reads
only the affected weeks, regardless of the length of its riders' histories.
"""

from collections import Counter, defaultdict
from collections.abc import Callable
from datetime import date, timedelta
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.functions.calendar import period_number, start_of_week, week_start
from ebbline.functions.identity import pseudonymize
from ebbline.operators.cleaning import (
    FeedOutline,
    clean_active_weeks,
    has_tier,
    is_active,
    is_full_week,
)
from ebbline.operators.joins import union_by_name
from ebbline.operators.labels import label_churn, with_churn_condition
from ebbline.operators.loading import (
    nullify_non_finite,
    filter_listed_riders,
    pseudonymize_riders,
)
from ebbline.operators.sieve import join_prefiltered
from ebbline.operators.versions import VALUE_COLUMNS, latest_versions, find_upserts
from ebbline.schemas import ACTIVITY_EXPORT, PERIOD, ROW_KEY
from ebbline.session import run_concurrently, create_local_df
from ebbline.settings import PanelRules
from ebbline.sources.csv_folder import ACTIVITY_LAYOUT, read_csv_folder
from ebbline.storage.scratch import materialize
from ebbline.storage.table import TOMBSTONE, Table
from ebbline.storage.workspace import Workspace

# Up to this many keys, riders are filtered with an IN predicate so that Parquet can skip all others.
MAX_NAMED_KEYS = 1000


def _weekly_table(workspace: Workspace, name: str, entity: str = "rider_key") -> Table:
    return workspace.table(name, (entity, *PERIOD), order=(*PERIOD, entity))


def _build_pushdown_filter(keys: DataFrame) -> Column:
    """Build a Parquet pushdown predicate that matches at least the given keys (rider, optionally year and week).

    `keys` may be evaluated more than once, so it should be cheap to read.
    """
    entity, *period_cols = keys.columns
    key_rows = keys.head(MAX_NAMED_KEYS + 1)
    within_limit = len(key_rows) <= MAX_NAMED_KEYS
    rider_filter = (
        F.col(entity).isin(list({row[0] for row in key_rows}))
        if within_limit
        else F.lit(True)
    )
    if not period_cols:
        return rider_filter
    weeks_by_year = defaultdict(set)
    for *_, year, week in (
        key_rows if within_limit else keys.select(*period_cols).distinct().collect()
    ):
        weeks_by_year[year].add(str(week))
    predicates = [
        f"year = {year} and week in ({', '.join(sorted(weeks))})"
        for year, weeks in weeks_by_year.items()
    ]
    return rider_filter & F.expr(" or ".join(predicates) or "false")


def _clean_and_deduplicate(rows: DataFrame) -> DataFrame:
    return latest_versions(nullify_non_finite(rows.where("rider_id is not null")))


def _upsert_versions(table: Table, incoming: DataFrame, tag: str) -> None:
    """Upsert the incoming rows that are new or supersede the stored version. Expects one row per key."""
    last_tag = table.last_tag()
    if last_tag is None:
        table.replace(incoming, tag)
    elif last_tag != tag:
        incoming = materialize(incoming)
        keys = incoming.select(*table.keys)
        existing = join_prefiltered(
            table.read().where(_build_pushdown_filter(keys)),
            keys,
            table.keys,
            "left_semi",
        )
        table.upsert(find_upserts(incoming, existing, table.keys[0]), tag)


class ActivityStore:
    """Maintains the `activity` table: the latest version of each rider-week, with no further cleaning."""

    def __init__(self, workspace: Workspace):
        self.workspace = workspace
        self.table = _weekly_table(workspace, "activity", "rider_id")

    def upsert(self, rows: DataFrame, tag: str) -> None:
        """Upsert typed rows. Rows with a null `rider_id` are appended to `unidentified_rows`."""
        unidentified = rows.where("rider_id is null").select(
            *ACTIVITY_EXPORT.names, "exported_at"
        )
        self.workspace.table("unidentified_rows").append(unidentified, tag)
        _upsert_versions(self.table, _clean_and_deduplicate(rows), tag)

    def merge_files(self, folder: str, tag: str) -> DataFrame:
        """Merge a folder of CSV exports, whose bad lines go to `activity_quarantine`.

        Returns the table with the `action` taken on each row: 'inserted', 'updated' or 'kept'.
        """
        if self.table.last_tag() != tag:
            parsed = read_csv_folder(self.workspace.spark, folder, ACTIVITY_LAYOUT)
            self.workspace.table("activity_quarantine").append(parsed.rejected(), tag)
            self.upsert(parsed.rows(), tag)
        written = self.table.last_written()
        if "action" not in written.columns:
            return written.withColumn("action", F.lit("inserted"))
        unchanged = self.table.untouched().withColumn("action", F.lit("kept"))
        return unchanged.unionByName(written.select(*unchanged.columns))


class _Watermarks(NamedTuple):
    """The `latest` (incomplete) period and the label `horizon`, both after and before a batch."""

    latest: int | None = None
    horizon: date | None = None
    latest_before: int | None = None
    horizon_before: date | None = None
    # Count of worked rows per period, from which the watermarks are derived.
    worked: dict[int, int] | None = None


class LabelStore:
    """An incrementally maintained materialized `view` of the labelled panel of all rows ingested so far.

    A label depends only on the rider's next worked week or, for their last week, on the horizon. A rider state
    table therefore tracks each rider's worked `weeks`, with riders sorted by `last_worked`. A batch relabels the
    rows it changed and the worked week preceding each. When the horizon moves, the riders whose label flips are
    looked up by `last_worked`.

    `view` must derive each of its rows from the labelled row with the same key and that rider's next row.
    A view that is `windowed` by `rider_key` reuses the labelling shuffle.
    """

    def __init__(
        self,
        workspace: Workspace,
        lookup: DataFrame,
        rules: PanelRules = PanelRules(),
        name: str = "labelled_panel",
        view: Callable[[DataFrame], DataFrame] = with_churn_condition,
        windowed: bool = False,
    ):
        self.table = _weekly_table(workspace, name)
        self._changes = workspace.table(f"{name}_changes")
        # Also retain inactive weeks and the incomplete latest week, since later rows can make them relevant.
        self._versions = _weekly_table(workspace, f"{name}_versions")
        self._riders = workspace.table(
            f"{name}_riders", ["rider_key"], order=["last_worked", "rider_key"]
        )
        self._horizons = workspace.table(f"{name}_horizon")
        self._spark = workspace.spark
        self._lookup = lookup
        self._rules = rules
        self._view = view
        self._windowed = windowed

    def apply(self, rows: DataFrame, tag: str) -> None:
        """Ingest a batch of raw weekly rows."""
        last_tags = self._riders.last_tag(), self.table.last_tag()
        if last_tags == (tag, tag):
            return
        is_initial_load = self._versions.last_tag() is None
        incoming = self._listed_versions(rows)
        if is_initial_load:
            incoming = materialize(incoming)
            self._versions.replace_rekeyed(
                incoming.withColumnRenamed("rider_id", "rider_key"), tag, pseudonymize
            )
        else:
            _upsert_versions(self._versions, pseudonymize_riders(incoming), tag)
        watermarks = self._marks(tag)
        is_complete = period_number() < F.lit(watermarks.latest)
        if None in last_tags:
            # The initial load is the full history. It is still partitioned by rider, with ids that shuffle cheaply.
            history = (incoming if is_initial_load else self._versions.read()).where(
                is_complete
            )
            riders = _with_last_worked(
                _periods_by_rider(history).selectExpr("rider_key", "worked as weeks")
            )
            changes = self._derive(history, watermarks)
        else:
            unchanged = self._versions.untouched()
            complete = unchanged.unionByName(
                self._versions.last_written().select(*unchanged.columns)
            ).where(is_complete)
            # Write the changes before updating the rider state, because they are derived from its previous weeks.
            affected_riders = materialize(self._concerned_riders(complete, watermarks))
            if self._changes.last_tag() != tag:
                self._changes.replace(
                    self._relabelled(affected_riders, complete, watermarks), tag
                )
            riders = affected_riders.where("changed").select(
                "rider_key", "weeks", "last_worked"
            )
            changes = self._changes.read().select(
                *ROW_KEY, "new.*", F.isnull("new").alias(TOMBSTONE)
            )
        run_concurrently(
            self._spark,
            [
                partial(self._riders.upsert, riders, tag),
                partial(self.table.upsert, changes, tag),
            ],
        )

    def last_changes(self) -> DataFrame:
        """Return the rows that the latest batch changed in an existing table, with their `old` and `new` values."""
        return self._changes.read()

    def _listed_versions(self, rows: DataFrame) -> DataFrame:
        """Return the latest versions of listed riders' full weeks, in one shuffle unless duplicates cause skew."""
        identified = nullify_non_finite(
            rows.where(is_full_week(self._rules)).where("rider_id is not null")
        )
        versions = FeedOutline.measure(rows, self._lookup, self._rules).latest_versions(
            identified
        )
        return filter_listed_riders(
            versions.select("rider_id", *PERIOD, *VALUE_COLUMNS), self._lookup
        )

    def _marks(self, tag: str) -> _Watermarks:
        """Update and return the watermarks, adjusting the worked row counts from this batch's changes only."""
        last_tag = self._horizons.last_tag()
        previous = (
            _Watermarks(*self._horizons.read().collect()[0])
            if last_tag
            else _Watermarks()
        )
        if last_tag == tag:
            return previous
        worked_counts = Counter(previous.worked)
        worked_counts.update(_compute_worked_row_deltas(self._versions.last_written()))
        latest = max(worked_counts, default=None)
        complete_periods = [
            period
            for period in worked_counts
            if worked_counts[period] and period < latest
        ]
        horizon = (
            start_of_week(*divmod(max(complete_periods), 100))
            if complete_periods
            else None
        )
        watermarks = _Watermarks(
            latest, horizon, previous.latest, previous.horizon, dict(worked_counts)
        )
        ddl = "latest bigint, horizon date, latest_before bigint, horizon_before date, worked map<bigint, bigint>"
        self._horizons.replace(create_local_df(self._spark, [watermarks], ddl), tag)
        return watermarks

    def _concerned_riders(
        self, complete: DataFrame, watermarks: _Watermarks
    ) -> DataFrame:
        """Return riders in the batch or the newly completed week, and those whose last label the horizon flips.

        Each row has the rider's updated `weeks`, whether they `changed`, and the `stale` periods to relabel.
        """
        updates = [
            self._versions.last_written().where(
                period_number() < F.lit(watermarks.latest)
            )
        ]
        if watermarks.latest_before not in (None, watermarks.latest):
            updates.append(
                complete.where(
                    "year = {} and week = {}".format(
                        *divmod(watermarks.latest_before, 100)
                    )
                )
            )
        incoming = materialize(_periods_by_rider(union_by_name(*updates)))
        stored = self._riders.read()
        existing = stored.where(
            _build_pushdown_filter(incoming.select("rider_key"))
        ).join(incoming, "rider_key", "left_semi")
        riders = incoming.join(existing, "rider_key", "left")
        label_flips = F.lit(False)
        if (
            watermarks.horizon
            and watermarks.horizon_before
            and watermarks.horizon != watermarks.horizon_before
        ):
            gap = timedelta(weeks=self._rules.gap_weeks)
            low, high = sorted(
                [watermarks.horizon - gap, watermarks.horizon_before - gap]
            )
            label_flips = (F.col("last_worked") > low) & (F.col("last_worked") <= high)
            riders = union_by_name(
                riders,
                stored.where(label_flips).join(incoming, "rider_key", "left_anti"),
            )

        filled = riders.withColumns(
            {
                name: F.coalesce(name, F.array())
                for name in ("weeks", "touched", "worked")
            }
        )
        weeks = F.expr("sort_array(array_except(weeks, touched) || worked)")
        updated = _with_last_worked(
            filled.withColumns({"changed": weeks != F.col("weeks"), "weeks": weeks})
        )
        preceding = F.expr(
            "transform(touched, period -> array_max(filter(weeks, earlier -> earlier < period)))"
        )
        flipped = F.array(F.when(label_flips, F.array_max("weeks")))
        stale = F.array_distinct(
            F.array_compact(F.concat("touched", preceding, flipped))
        )
        return updated.select(
            "rider_key", "weeks", "last_worked", "changed", stale.alias("stale")
        )

    def _relabelled(
        self, affected_riders: DataFrame, complete: DataFrame, watermarks: _Watermarks
    ) -> DataFrame:
        """Relabel each stale row using only the rider's next worked week, and return the rows that changed."""
        following = "transform(stale, period -> array_min(filter(weeks, later -> later > period)))"
        periods = f"explode(array_union(stale, array_compact({following}))) as period"
        flagged = affected_riders.selectExpr("*", periods).withColumn(
            "is_stale", F.expr("array_contains(stale, period)")
        )
        keys = _with_year_and_week(flagged, "period").select(*ROW_KEY, "is_stale")
        key_filter = _build_pushdown_filter(keys.select(*ROW_KEY))
        stale_keys = keys.where("is_stale")
        recomputed = self._derive(
            join_prefiltered(complete.where(key_filter), keys, ROW_KEY, "left_semi"),
            watermarks,
        )
        stored = join_prefiltered(
            self.table.read().where(key_filter), stale_keys, ROW_KEY, "left_semi"
        )
        return _get_changed_rows(
            stored, recomputed.join(stale_keys, list(ROW_KEY), "left_semi")
        )

    def _derive(self, complete: DataFrame, watermarks: _Watermarks) -> DataFrame:
        entity = _get_entity_column(complete)
        cleaned = clean_active_weeks(complete, self._rules, entity)
        if self._windowed and entity == "rider_id":
            # Partition by the pseudonymised key, but carry only the smaller id through the shuffle.
            cleaned = pseudonymize_riders(
                cleaned.repartition(pseudonymize(F.col(entity)))
            )
            entity = "rider_key"
        return self._view(
            _ensure_rider_key(
                label_churn(
                    cleaned, entity, self._rules.gap_weeks, horizon=watermarks.horizon
                )
            )
        )


def _get_entity_column(rows: DataFrame) -> str:
    return "rider_id" if "rider_id" in rows.columns else "rider_key"


def _ensure_rider_key(rows: DataFrame) -> DataFrame:
    return pseudonymize_riders(rows) if "rider_id" in rows.columns else rows


def _compute_worked_row_deltas(written: DataFrame) -> dict[int, int]:
    """Return the net change in worked row count per period caused by the written versions."""
    signed = [written.withColumn("sign", F.lit(1))]
    if "replaced" in written.columns:
        signed.append(written.select(*PERIOD, "replaced.*", F.lit(-1).alias("sign")))
    delta = F.sum(F.when(is_active() & has_tier(), F.col("sign")).otherwise(0))
    return dict(union_by_name(*signed).groupBy(period_number()).agg(delta).collect())


def _periods_by_rider(versions: DataFrame) -> DataFrame:
    """Collect each rider's `touched` and `worked` periods. Both arrays are bounded by the number of calendar weeks."""
    period = period_number().cast("int")
    worked = F.sort_array(F.collect_set(F.when(is_active() & has_tier(), period)))
    periods = versions.groupBy(_get_entity_column(versions)).agg(
        F.collect_set(period).alias("touched"), worked.alias("worked")
    )
    return _ensure_rider_key(periods)


def _with_last_worked(riders: DataFrame) -> DataFrame:
    return (
        _with_year_and_week(riders, "array_max(weeks)")
        .withColumn("last_worked", week_start())
        .drop(*PERIOD)
    )


def _with_year_and_week(rows: DataFrame, period_expr: str) -> DataFrame:
    return rows.selectExpr(
        "*", f"int({period_expr} div 100) as year", f"int({period_expr} % 100) as week"
    )


def _get_changed_rows(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    values = F.struct(*[name for name in recomputed.columns if name not in ROW_KEY])
    old = stored.select(*ROW_KEY, values.alias("old"))
    new = recomputed.select(*ROW_KEY, values.alias("new"))
    return old.join(new, list(ROW_KEY), "full").where("old is distinct from new")


def label_changes(changes: DataFrame) -> DataFrame:
    """Return the rider-weeks in `LabelStore.last_changes` that were 'inserted', 'deleted' or 'relabelled'."""
    change_type = (
        F.when(F.isnull("old"), "inserted")
        .when(F.isnull("new"), "deleted")
        .otherwise("relabelled")
    )
    return changes.select(
        *ROW_KEY,
        change_type.alias("change"),
        F.col("old.label").alias("old_label"),
        F.col("new.label").alias("new_label"),
    ).where("old_label is distinct from new_label")
