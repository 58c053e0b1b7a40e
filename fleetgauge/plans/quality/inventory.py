"""Data quality checks for the host and VM inventory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    inline,
    isnull,
    struct,
    when,
)

from fleetgauge.functions.predicates import (
    all_not_null,
    contains_none,
    null_to_false,
    is_set,
)
from fleetgauge.operators.grouping import distinct_non_null, count_by_key
from fleetgauge.operators.joins import lookup
from fleetgauge.plans.compute.inventory import (
    MODE_COLUMNS,
    active_vms,
    filter_hosts_in_scope,
)
from fleetgauge.policy import DEFAULT_POLICY, Policy
from fleetgauge.workspace import materialize


def find_duplicate_vms(
    hosts: DataFrame, vms: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Return each VM UUID that the audit drops as a duplicate, with its occurrence count and placement summary.

    Occurrences are counted first with a cheap sum, so placement details are joined only for the few duplicates.
    """
    in_scope_hosts = filter_hosts_in_scope(hosts, policy)
    by_uuid = lookup(
        active_vms(vms),
        count_by_key(in_scope_hosts, ["fullname"], "listings"),
        "fullname",
    ).groupBy("vmuuid")
    duplicate_uuids = materialize(
        by_uuid.agg(F.sum("listings").alias("copies")).filter(col("copies") > 1)
    )

    duplicate_vms = lookup(
        active_vms(vms), duplicate_uuids, "vmuuid", match_nulls=True
    ).distinct()
    placements = lookup(
        duplicate_vms,
        distinct_non_null(in_scope_hosts, "fullname", "cluster"),
        "fullname",
    )
    return placements.groupBy("vmuuid", "copies").agg(
        count_distinct("fullname").alias("hosts"),
        count_distinct("cluster").alias("clusters"),
        F.min("cluster").alias("first_cluster"),
        F.max("cluster").alias("last_cluster"),
    )


def classify_drop_reasons(
    hosts: DataFrame, vms: DataFrame, policy: Policy = DEFAULT_POLICY
) -> DataFrame:
    """Count VM records by the first reason the audit drops them, or as ``kept`` if they are retained."""
    in_scope = contains_none(
        "cluster", policy.excluded_cluster_marks, policy.ignore_case
    )
    host_row_counts = hosts.groupBy(col("fullname").alias("esxihost")).agg(
        count_if(in_scope).alias("listings")
    )
    record_reason = (
        when(~null_to_false(is_set("isactive")), "inactive")
        .when(isnull("listings"), "unknown_host")
        .when(col("listings") == 0, "out_of_scope")
    )
    uuid_counts = (
        lookup(vms, host_row_counts, "esxihost", "left")
        .groupBy("vmuuid", record_reason.alias("own_fault"))
        .agg(count("*").alias("records"), F.sum("listings").alias("copies"))
    )
    uuid_reason = (
        when(col("copies") > 1, "duplicate")
        .when(isnull("vmuuid"), "no_uuid")
        .otherwise("kept")
    )
    reason_counts = uuid_counts.groupBy(
        coalesce("own_fault", uuid_reason).alias("reason")
    ).agg(F.sum("records").alias("records"), count("vmuuid").alias("uuids"))
    # At most six rows remain, so collect them into an array to get the total without a second pass.
    summary = reason_counts.agg(
        collect_list(struct("*")).alias("reasons"), F.sum("records").alias("total")
    )
    with_total = summary.select(inline("reasons"), "total")
    return with_total.withColumn("record_share", col("records") / col("total")).drop(
        "total"
    )


def idle_hosts(hosts: DataFrame, vms: DataFrame) -> DataFrame:
    """Return hosts with no active VM records, with their historical record count and latest record timestamp."""
    by_host = hosts.filter(all_not_null("fullname")).groupBy("fullname")
    host_details = by_host.agg(
        F.min("cluster").alias("cluster_name"), F.max("memorysize").alias("memorysize")
    )
    host_activity = vms.groupBy(col("esxihost").alias("fullname")).agg(
        bool_or(is_set("isactive")).alias("busy"),
        count("*").alias("past_records"),
        F.max("recordedat").alias("last_recorded"),
    )
    idle_hosts = host_details.join(host_activity, "fullname", "left").filter(
        ~null_to_false(col("busy"))
    )
    return idle_hosts.drop("busy").fillna({"past_records": 0})


def find_mode_conflicts(hosts: DataFrame) -> DataFrame:
    """Return clusters with zero or multiple non-null (vCenter, EVC mode) pairs, which the audit drops or duplicates."""
    clustered_hosts = hosts.filter(all_not_null("cluster")).withColumnRenamed(
        "cluster", "cluster_name"
    )
    mode_counts = clustered_hosts.groupBy("cluster_name").agg(
        count_distinct(*MODE_COLUMNS).alias("combinations")
    )
    problem = when(col("combinations") == 0, "missing").otherwise("conflict")
    affected_hosts = lookup(
        clustered_hosts, mode_counts.filter(col("combinations") != 1), "cluster_name"
    )
    return affected_hosts.groupBy(
        "cluster_name", problem.alias("problem"), "combinations"
    ).agg(
        count_distinct("vcenter").alias("vcenters"),
        count_distinct("evcmodecluster").alias("evc_modes"),
        count_distinct("fullname").alias("hosts"),
        count_distinct(when(isnull("evcmodecluster"), col("fullname"))).alias(
            "hosts_without_mode"
        ),
    )
