"""Data quality checks for the storage warehouse, and a summary of capacity excluded from the storage report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from fleetgauge.functions.dates import utc_day
from fleetgauge.functions.numbers import sum_or_zero
from fleetgauge.functions.predicates import all_not_null, null_to_false, is_set
from fleetgauge.operators.joins import lookup, union_by_name
from fleetgauge.plans.storage.warehouse import (
    Warehouse,
    rename_array_columns,
    family_in_scope,
    microcode_in_scope,
    select_host_names,
    with_dimensions,
    with_snapshot_day,
)
from fleetgauge.policy import DEFAULT_POLICY, Policy


def run_fact_checks(warehouse: Warehouse) -> DataFrame:
    """Count total, orphaned, invalid, late-arriving and duplicate facts per snapshot key.

    Each check reads only the columns it needs and aggregates early. Only the duplicate check
    has to shuffle full rows.
    """
    facts, hosts, arrays, dates = warehouse
    provisioned = col("provisionedcapacitymb")
    used = col("usedcapacitymb")
    row_checks = {
        "missing_amount": provisioned.isNull() | used.isNull(),
        "negative_amount": (provisioned < 0) | (used < 0),
        "overfilled": used > provisioned,
        "late_facts": utc_day("loadedat") > col("snapshot_day"),
    }
    counts_by_array = (
        with_snapshot_day(facts, dates, "left")
        .groupBy("datetk", "storagetk")
        .agg(
            count("*").alias("facts"),
            *(count_if(check).alias(name) for name, check in row_checks.items()),
        )
    )
    known_arrays = arrays.select(
        col("tk").alias("storagetk"), lit(0).alias("unknown_array")
    )
    array_checks = lookup(counts_by_array, known_arrays, "storagetk", "left")
    orphaned_facts = facts.join(select_host_names(hosts), "hosttk", "anti")

    findings = union_by_name(
        dates.select(col("tk").alias("datetk"), col("fulldate").alias("snapshot_day")),
        array_checks.withColumn("unknown_array", coalesce("unknown_array", "facts")),
        orphaned_facts.select("datetk", lit(1).alias("unknown_host")),
        facts.distinct().select("datetk", lit(1).alias("distinct_facts")),
    )
    return findings.groupBy("datetk").agg(
        F.max("snapshot_day").alias("snapshot_day"),
        *(
            sum_or_zero(name).alias(name)
            for name in ("facts", "unknown_host", "unknown_array", *row_checks)
        ),
        (sum_or_zero("facts") - sum_or_zero("distinct_facts")).alias("repeated_facts"),
    )


def summarize_excluded_storage(
    warehouse: Warehouse, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate the facts excluded from the storage report by array and first matching exclusion reason."""
    reason = (
        when(~null_to_false(is_set("mappedbyvm")), "not_vm_mapped")
        .when(~family_in_scope(policy), "family")
        .when(~microcode_in_scope(policy), "microcode")
    )
    facts = with_dimensions(
        warehouse.facts,
        select_host_names(warehouse.hosts),
        rename_array_columns(warehouse.arrays),
    )
    excluded_facts = facts.withColumn("reason", reason).filter(all_not_null("reason"))
    return excluded_facts.groupBy(
        "storagetk", "reason", col("Array").alias("array_alias")
    ).agg(
        count("*").alias("facts"),
        count_distinct("hosttk").alias("hosts"),
        sum_or_zero("provisionedcapacitymb").alias("provisioned_mb"),
        sum_or_zero("usedcapacitymb").alias("used_mb"),
    )
