"""Jobs that rewrite a warehouse table. Each commits atomically and leaves the previous version readable."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.joins import semi_join, lookup_join
from cardwatch.operators.sieve import bloom_join, prefilter_by_keys
from cardwatch.schemas import LONG, OPERATION, TEXT, build_schema
from cardwatch.sources.feeds import TRANSACTIONS, Delivery
from cardwatch.sources.scratch import materialize
from cardwatch.sources.table import Table, day_partition_filter
from cardwatch.warehouse.cleaning import validate_corrections
from cardwatch.warehouse.loads import append_files
from cardwatch.warehouse.store import Warehouse
from cardwatch.warehouse.terminals import repaired

# Initial-load rows aren't partitioned, so readers still scan them for overwritten days. Once this fraction of
# a table is being rewritten, a full rewrite is cheaper than filtering out the stale rows in every later scan.
WHOLE_REWRITE_SHARE = 0.9


def removed_transactions(warehouse: Warehouse) -> Table:
    """Return the audit table of fact rows removed by deduplication, each with the number of `copies` removed."""
    return warehouse.side_table(
        "removed_transactions", build_schema(OPERATION, copies=LONG)
    )


def get_rejected_corrections_table(warehouse: Warehouse) -> Table:
    """Return the quarantine table of raw corrections that were malformed or had no id, with the rejection reason."""
    return warehouse.side_table(
        "quarantine/corrections", build_schema(TRANSACTIONS.schema, reason=TEXT)
    )


def deduplicate_transactions(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the fact table and return one row per transaction, with its original row count as `copies`.

    For each id, keep the earliest row, breaking ties on the other columns in ascending order, nulls last.
    Rows with a null id are duplicates only if all transaction columns match. Candidate duplicates are found
    by id alone, so only that small subset is grouped by all columns, and only the day partitions
    that lose a row are rewritten.
    """
    table = warehouse.transactions
    existing_rows = table.read()
    value_cols = table.schema.names[1:]
    duplicate_ids = materialize(
        existing_rows.groupBy("trans_id")
        .count()
        .filter(F.col("count") > 1)
        .select("trans_id")
    )
    candidate_rows = lookup_join(
        existing_rows, duplicate_ids, ["trans_id"], "left_semi", nulls_match=True
    )
    row_counts = materialize(
        candidate_rows.groupBy(*table.schema.names).agg(F.count("*").alias("copies"))
    )

    nulls_last_key = F.struct(
        *[part for name in value_cols for part in (F.col(name).isNull(), F.col(name))]
    )
    fallback_key = F.when(F.col("trans_id").isNull(), F.struct(*OPERATION.names))
    deduplicated_rows = (
        row_counts.groupBy("trans_id", fallback_key)
        .agg(F.min(nulls_last_key).alias("row"), F.sum("copies").alias("copies"))
        .select("trans_id", *[f"row.{name}" for name in value_cols], "copies")
    )
    removed_rows = materialize(
        row_counts.union(deduplicated_rows.withColumn("copies", F.lit(-1)))
        .groupBy(*OPERATION.names)
        .agg(F.sum("copies").alias("copies"))
        .filter(F.col("copies") > 0)
    )

    def exclude_duplicate_ids(df: DataFrame) -> DataFrame:
        return lookup_join(
            df, duplicate_ids, ["trans_id"], "left_anti", nulls_match=True
        )

    removed_transactions(warehouse).append(
        removed_rows, f"from_version_{table.version()}"
    )
    if days := table.days_of(removed_rows):
        table.replace_days(
            exclude_duplicate_ids(table.read(day_partition_filter(days))).union(
                table.within(deduplicated_rows.drop("copies"), days)
            ),
            days,
        )
    return (
        exclude_duplicate_ids(existing_rows)
        .withColumn("copies", F.lit(1))
        .union(deduplicated_rows)
        .select(*OPERATION.names, "copies")
    )


def merge_corrections(warehouse: Warehouse, delivery: Delivery) -> DataFrame:
    """Upsert the latest correction for each transaction, replacing all existing rows with its id.

    Returns those corrections with their `action`: 'inserted', 'updated' or 'unchanged'. Rows that are
    malformed or have no id go to a dedicated quarantine table. Only day partitions that lose a row are
    rewritten, unless they make up nearly the whole table, in which case it is rewritten in full.
    """
    table = warehouse.transactions
    existing_rows = table.read()
    validated = validate_corrections(delivery.rows)
    latest_corrections = (
        validated.good()
        .groupBy("trans_id")
        .agg(F.max(F.struct("feed_date", *OPERATION.names[1:])).alias("latest"))
        .select("trans_id", "latest.*")
    )
    row_struct = F.struct(*OPERATION.names)
    candidate_rows = materialize(
        prefilter_by_keys(existing_rows, validated.good().select("trans_id").distinct())
    )
    existing_by_id = candidate_rows.groupBy("trans_id").agg(
        F.count("*").alias("held_rows"), F.max(row_struct).alias("held")
    )
    action = (
        F.when(F.col("held_rows").isNull(), "inserted")
        .when((F.col("held_rows") == 1) & (F.col("held") == row_struct), "unchanged")
        .otherwise("updated")
    )
    merge_result = materialize(
        latest_corrections.join(existing_by_id, "trans_id", "left").select(
            *table.schema.names, action.alias("action")
        )
    )

    append_files(get_rejected_corrections_table(warehouse), validated.bad(), delivery)
    updated_ids = merge_result.filter(F.col("action") == "updated").select("trans_id")
    upserts = merge_result.filter(F.col("action") != "unchanged").drop("action")
    if days := table.days_of(semi_join(candidate_rows, updated_ids, ["trans_id"])):
        is_full_rewrite = table.share_within(existing_rows, days) >= WHOLE_REWRITE_SHARE
        unchanged_rows = bloom_join(
            (
                existing_rows
                if is_full_rewrite
                else table.read(day_partition_filter(days))
            ),
            updated_ids,
            ["trans_id"],
            "left_anti",
        )
        table.replace_days(
            upserts, None if is_full_rewrite else days, kept=unchanged_rows
        )
    elif not upserts.isEmpty():
        table.append(upserts)
    return merge_result


def repair_terminal_history(warehouse: Warehouse) -> None:
    """Rewrite the terminal history with non-overlapping versions."""
    warehouse.terminals.replace(repaired(warehouse.terminals.read()))


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Count the rows, distinct keys and null keys of each main table, for reconciling two warehouses."""
    table_specs = [
        ("transactions", warehouse.transactions, "trans_id"),
        ("blacklist", warehouse.blacklist, "passport_num"),
        ("terminals", warehouse.terminals, "terminal_id"),
        ("mart", warehouse.mart, "passport"),
    ]
    totals = [
        table.read().select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(key).alias("distinct_keys"),
            F.count_if(F.col(key).isNull()).alias("null_keys"),
        )
        for name, table, key in table_specs
    ]
    return reduce(DataFrame.union, totals)
