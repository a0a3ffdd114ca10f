"""Streaming jobs that maintain tables from the weekly activity feed.

Restatements can arrive more than a year late and must still be applied, so a watermark could never evict state.
These jobs therefore keep their state in stored tables instead of the executors' state stores.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbline.jobs.incremental import ActivityStore, LabelStore
from ebbline.operators.cleaning import is_active
from ebbline.operators.joins import join_null_safe
from ebbline.operators.labels import churn_events
from ebbline.operators.loading import match_lookup, pseudonymize_riders
from ebbline.schemas import PEER_GROUP
from ebbline.settings import PanelRules
from ebbline.sources.csv_folder import ACTIVITY_LAYOUT, parse_files
from ebbline.sources.text_files import TextFiles
from ebbline.storage.files import escape_glob
from ebbline.storage.workspace import Workspace
from ebbline.streaming.runner import TableStream


def load_extracts(
    files_df: DataFrame, lookup_df: DataFrame, workspace: Workspace
) -> TableStream:
    """Append the good lines of a `file_stream` to `loaded_activity`, and the bad to `activity_quarantine`."""
    loaded_table = workspace.table("loaded_activity")

    def process_batch(batch_df: DataFrame, tag: str) -> None:
        # Safe to collect: the batch contains only file paths, which the stream's source log already lists.
        paths = [escape_glob(row.path) for row in batch_df.collect()]
        parsed = parse_files(TextFiles(workspace.spark, paths), ACTIVITY_LAYOUT)
        workspace.table("activity_quarantine").append(parsed.rejected(), tag)
        loaded_table.append(
            pseudonymize_riders(
                match_lookup(parsed.rows().drop("file_name"), lookup_df)
            ),
            tag,
        )

    return TableStream(files_df, process_batch, loaded_table)


def upsert_activity(activity_df: DataFrame, workspace: Workspace) -> TableStream:
    """Upsert the latest version of each rider-week into `activity`, regardless of arrival order."""
    store = ActivityStore(workspace)
    return TableStream(activity_df, store.upsert, store.table)


def track_churn_events(
    activity_df: DataFrame,
    lookup_df: DataFrame,
    workspace: Workspace,
    rules: PanelRules = PanelRules(),
) -> TableStream:
    """Maintain `churn_events`. Inactivity creates events as the horizon advances, and late data can retract them."""
    build_events = partial(churn_events, entity="rider_key")
    store = LabelStore(
        workspace, lookup_df, rules, "churn_events", build_events, windowed=True
    )
    return TableStream(activity_df, store.apply, store.table)


def aggregate_weekly_activity(
    activity_df: DataFrame, workspace: Workspace
) -> TableStream:
    """Maintain totals per city and week in `weekly_activity`, counting exact duplicates once."""
    seen_table = workspace.table("distinct_rows")
    totals_table = workspace.table("weekly_activity", PEER_GROUP)

    def process_batch(df: DataFrame, tag: str) -> None:
        if seen_table.last_tag() != tag:
            seen_table.append(
                (
                    _drop_seen_rows(df, seen_table.read())
                    if seen_table.last_tag()
                    else df.distinct()
                ),
                tag,
            )
        totals_df = _aggregate_totals(seen_table.last_written())
        if totals_table.last_tag():
            totals_df = totals_df.unionByName(
                totals_table.read()
                .join(totals_df, totals_table.keys, "left_semi")
                .drop("mean_deliveries")
            )
        totals_table.upsert(_merge_totals(totals_df), tag)

    return TableStream(activity_df, process_batch, totals_table)


def _drop_seen_rows(batch_df: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Deduplicate a batch against history. Duplicates share `exported_at`, so Parquet statistics prune the scan."""
    min_ts, max_ts = batch_df.agg(
        F.min("exported_at").cast("string"), F.max("exported_at").cast("string")
    ).first()
    bounds = [F.lit(ts).cast("timestamp_ntz") for ts in (min_ts, max_ts)]
    return join_null_safe(
        batch_df.distinct(),
        seen_df.where(F.col("exported_at").between(*bounds)),
        batch_df.columns,
        "left_anti",
    )


def _aggregate_totals(activity_df: DataFrame) -> DataFrame:
    return (
        activity_df.fillna(0, subset="city_id")
        .groupBy(*PEER_GROUP)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_active()).alias("active_rows"),
            F.count("completed_deliveries").alias("n_values"),
            F.sum("completed_deliveries").alias("deliveries"),
            F.max("exported_at").alias("last_exported_at"),
        )
    )


def _merge_totals(totals_df: DataFrame) -> DataFrame:
    return totals_df.groupBy(*PEER_GROUP).agg(
        *[
            F.sum(name).alias(name)
            for name in ("n_rows", "active_rows", "n_values", "deliveries")
        ],
        F.try_divide(F.sum("deliveries"), F.sum("n_values")).alias("mean_deliveries"),
        F.max("last_exported_at").alias("last_exported_at"),
    )
