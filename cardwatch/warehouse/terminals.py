"""Maintenance of the SCD Type 2 terminal history from daily full snapshots.

A snapshot lists every active terminal, so any terminal missing from it is treated as deleted. These functions
must therefore be called only for days that actually have a file; the load functions ensure this.
"""

from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.text import trim_to_null
from cardwatch.operators.joins import anti_join, skew_join
from cardwatch.operators.timelines import is_effective_on, resolve_version_overlaps
from cardwatch.operators.unions import labelled_union
from cardwatch.rules.places import get_active_terminals, is_active_version
from cardwatch.schemas import OPEN_END_DATE, TERMINAL_FILE, TERMINAL_VERSION
from cardwatch.sources.scratch import materialize

ID, *ATTRIBUTES = TERMINAL_FILE.names


def _trim_columns(raw: DataFrame) -> DataFrame:
    return raw.withColumns({name: trim_to_null(name) for name in TERMINAL_FILE.names})


def _deduplicate_snapshots(raw: DataFrame) -> DataFrame:
    """Return one row per terminal and file, with its attributes as `cut`. For duplicates, keep the maximum struct."""
    rows_with_id = _trim_columns(raw).filter(F.col(ID).isNotNull())
    return rows_with_id.groupBy(ID, "feed_date").agg(
        F.max(F.struct(*ATTRIBUTES)).alias("cut")
    )


def _attributes_differ(left: Column, right: Column) -> Column:
    """Check whether any attribute differs between two structs. A null on either side does not count as a change."""
    return reduce(or_, [left[name] != right[name] for name in ATTRIBUTES])


def _build_version_struct(
    is_deleted: Column, effective_from: Column, effective_to: Column
) -> Column:
    return F.struct(
        is_deleted.cast("int").alias("deleted_flg"),
        effective_from.alias("effective_from"),
        effective_to.alias("effective_to"),
    )


def merge_snapshots(
    history: DataFrame, raw: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return the history after applying the snapshots for `days` in date order, in a single pass.

    When a terminal is added, changed or deleted, any version effective on that day (including an open
    tombstone) is end-dated to the previous day, and a new version or tombstone is opened. Older versions
    are unchanged, and merging the same snapshot again is a no-op.
    """
    terminal_window = Window.partitionBy(ID).orderBy("day")
    window_cols = {
        "until": F.coalesce(
            F.date_sub(F.lead("day").over(terminal_window), 1), F.lit(OPEN_END_DATE)
        ),
        "previous": F.lag(F.struct("day", "cut")).over(terminal_window),
    }
    changes = materialize(
        _detect_changes(history, raw, sorted(days)).withColumns(window_cols)
    )
    is_deletion = F.col("day").isNotNull() & F.col("cut").isNull()
    new_version = _build_version_struct(is_deletion, F.col("day"), F.col("until"))

    # Close each existing version at the first change in its effective range. A deletion also copies it as a tombstone.
    is_first_change = is_effective_on(F.col("day")) & ~F.coalesce(
        is_effective_on(F.col("previous.day")), F.lit(False)
    )
    existing_version = _build_version_struct(
        F.col("deleted_flg"),
        F.col("effective_from"),
        F.coalesce(F.date_sub("day", 1), "effective_to"),
    )
    versions = F.when(
        is_deletion & is_active_version(), F.array(existing_version, new_version)
    ).otherwise(F.array(existing_version))
    updated_history = skew_join(history, changes, [ID], "left", is_first_change).select(
        *TERMINAL_FILE.names, F.inline(versions)
    )

    new_rows = (
        changes.select(
            ID,
            F.coalesce("cut", "previous.cut").alias("attributes"),
            new_version.alias("version"),
        )
        .filter(F.col("attributes").isNotNull())
        .select(ID, "attributes.*", "version.*")
    )
    return updated_history.unionByName(new_rows)


def _detect_changes(history: DataFrame, raw: DataFrame, days: list[date]) -> DataFrame:
    """Return one row per terminal change, with its `day` and the new attributes as `cut` (null for a deletion).

    Whether a snapshot is a change depends on earlier changes, so each terminal's days are folded in
    order. Existing versions are first reduced to each attribute's min and max per date range, since a
    snapshot differs from some version if and only if it differs from the min or max. Array sizes are
    therefore bounded by the number of days, regardless of how many rows a terminal has.
    """

    def aggregate_attributes(agg_fn: Callable[[str], Column]) -> Column:
        return F.struct(*[agg_fn(name).alias(name) for name in ATTRIBUTES])

    clipped_range = [
        F.greatest("effective_from", F.lit(days[0])).alias("first_day"),
        F.least("effective_to", F.lit(days[-1])).alias("last_day"),
    ]
    attribute_bounds = (
        history.filter(is_active_version() & F.col(ID).isNotNull())
        .filter(
            (F.col("effective_from") <= days[-1]) & (F.col("effective_to") >= days[0])
        )
        .groupBy(ID, *clipped_range)
        .agg(
            F.explode(
                F.array(aggregate_attributes(F.min), aggregate_attributes(F.max))
            ).alias("attributes")
        )
        .select(ID, F.struct("first_day", "last_day", "attributes").alias("held"))
    )
    snapshots = _deduplicate_snapshots(
        raw.filter(F.col("feed_date").isin(days))
    ).select(ID, F.struct(F.col("feed_date").alias("day"), "cut").alias("listed"))
    terminals = (
        attribute_bounds.unionByName(snapshots, allowMissingColumns=True)
        .groupBy(ID)
        .agg(
            F.collect_set("held").alias("held"),
            F.map_from_entries(F.collect_list("listed")).alias("cuts"),
        )
    )

    def apply_snapshot(changes: Column, day: Column) -> Column:
        last_change = F.try_element_at(changes, F.lit(-1))
        snapshot = F.try_element_at("cuts", day)
        open_versions = F.filter(
            "held",
            lambda v: day.between(v.first_day, v.last_day)
            & (last_change.isNull() | (v.first_day > last_change.day)),
        )
        current_attributes = F.array_compact(
            F.array_append(open_versions.attributes, last_change.cut)
        )
        is_insert_or_delete = snapshot.isNull() != (F.size(current_attributes) == 0)
        is_change = is_insert_or_delete | F.exists(
            current_attributes,
            lambda attributes: _attributes_differ(attributes, snapshot),
        )
        change = F.struct(day.alias("day"), snapshot.alias("cut"))
        return F.when(is_change, F.array_append(changes, change)).otherwise(changes)

    empty_changes = F.array().cast(
        f"array<{snapshots.schema['listed'].dataType.simpleString()}>"
    )
    return terminals.select(
        ID, F.inline(F.aggregate(F.lit(days), empty_changes, apply_snapshot))
    )


def diff_snapshot(history: DataFrame, raw_snapshot: DataFrame, day: date) -> DataFrame:
    """Return one row per terminal that differs between the snapshot and the history as of `day`.

    `change_type` is 'new', 'deleted', 'changed', or 'overlooked' when the only difference is a null
    on one side, which the merge ignores. For the last two, flags show which attributes differ.
    """
    active_terminals = (
        get_active_terminals(history, day)
        .filter(F.col(ID).isNotNull())
        .select(ID, F.struct(*ATTRIBUTES).alias("held"))
    )
    snapshot = _deduplicate_snapshots(raw_snapshot)
    comparison = skew_join(active_terminals, snapshot, [ID], "left").unionByName(
        snapshot, allowMissingColumns=True
    )

    is_matched = F.col("held").isNotNull() & F.col("cut").isNotNull()
    diff_flags = {
        f"{name.removeprefix('terminal_')}_differs": F.bool_or(
            F.when(is_matched, ~F.equal_null(f"held.{name}", f"cut.{name}"))
        )
        for name in ATTRIBUTES
    }
    change_type = (
        F.when(F.count("held") == 0, "new")
        .when(F.count("cut") == 0, "deleted")
        .when(F.bool_or(_attributes_differ(F.col("held"), F.col("cut"))), "changed")
        .when(reduce(or_, diff_flags.values()), "overlooked")
    )
    return (
        comparison.groupBy(ID)
        .agg(
            change_type.alias("change_type"),
            *[flag.alias(name) for name, flag in diff_flags.items()],
        )
        .filter(F.col("change_type").isNotNull())
    )


def compute_snapshot_churn(
    history: DataFrame, raw: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Count the terminals `listed`, `opened` (new or changed) and `deleted` in each snapshot.

    A truncated file looks valid but silently causes the city rule to miss alerts. It shows up here as a
    high `deleted_share`, computed as deleted / (listed + deleted).
    """
    outcomes = raw.select("feed_date", F.lit("file").alias("outcome")).distinct()
    if days:
        change_type = F.when(F.col("cut").isNull(), "deleted").otherwise("opened")
        changes = _detect_changes(history, raw, sorted(days)).select("day", change_type)
        outcomes = outcomes.union(changes).union(
            _deduplicate_snapshots(raw).select("feed_date", F.lit("listed"))
        )
    return (
        outcomes.groupBy("feed_date")
        .agg(
            *[
                F.count_if(F.col("outcome") == name).alias(name)
                for name in ("listed", "opened", "deleted")
            ]
        )
        .withColumn(
            "deleted_share", F.try_divide("deleted", F.col("listed") + F.col("deleted"))
        )
    )


def merge_snapshots_legacy(
    history: DataFrame, raw: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return the history the legacy warehouse would produce. Use only for migration reconciliation.

    Its bugs are preserved on purpose: all versions of a changed or deleted terminal are end-dated to the
    previous day, even those already closed; duplicate rows fan out; and rows with a null id are reinserted.
    """
    for day in sorted(days):
        snapshot = _trim_columns(raw.filter(F.col("feed_date") == day))
        changes = materialize(
            _detect_changes_legacy(get_active_terminals(history, day), snapshot)
        )
        end_dates = changes.filter(F.col("change_type") != "new").select(
            ID, F.lit(day - timedelta(days=1)).alias("ends")
        )
        updated_history = skew_join(
            history, end_dates.distinct(), [ID], "left"
        ).withColumn("effective_to", F.coalesce("ends", "effective_to"))
        new_version = _build_version_struct(
            F.col("change_type") == "deleted", F.lit(day), F.lit(OPEN_END_DATE)
        )
        history = updated_history.drop("ends").unionByName(
            changes.select(*TERMINAL_FILE.names, F.inline(F.array(new_version)))
        )
    return history


def _detect_changes_legacy(
    active_terminals: DataFrame, snapshot: DataFrame
) -> DataFrame:
    version_counts = active_terminals.groupBy(
        ID, F.struct(*ATTRIBUTES).alias("held")
    ).count()
    changed_rows = skew_join(
        snapshot,
        version_counts,
        [ID],
        where=_attributes_differ(F.struct(*ATTRIBUTES), F.col("held")),
    )
    changes_by_type = {
        "new": anti_join(snapshot, active_terminals, [ID]),
        "changed": changed_rows.withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "count"))
        ),
        "deleted": anti_join(active_terminals, snapshot, [ID]),
    }
    return labelled_union(changes_by_type, "change_type", TERMINAL_FILE.names)


def repaired(history: DataFrame) -> DataFrame:
    """Return the history with overlaps resolved. The later version takes precedence, and tombstones break ties."""
    return resolve_version_overlaps(history, ID, ["deleted_flg", *ATTRIBUTES]).select(
        *TERMINAL_VERSION.names
    )
