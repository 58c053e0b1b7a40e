"""Imputation of missing operating system tags and vCPU densities.

Clusters with a known value also get an out-of-fold prediction, which is useful for measuring accuracy and
identifying values that are likely to be wrong.
"""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, avg, coalesce, col, count, exp, lit, sinh, when

from fleetgauge.operators.joins import lookup
from fleetgauge.plans.capacity.hosts import get_cluster_members
from fleetgauge.plans.compute.inventory import count_vms_per_host
from fleetgauge.plans.models.crossfit import cross_fit
from fleetgauge.plans.models.features import (
    build_feed_features,
    build_hardware_features,
)
from fleetgauge.policy import LINUX, WINDOWS

# Round results for reproducibility, since Spark merges partial sums in a nondeterministic order.
_DECIMALS = 4


def classify_os(feed: DataFrame, hosts: DataFrame, labels: DataFrame) -> DataFrame:
    """Predict the probability that each feed cluster runs Windows, by logistic regression on workload and hardware."""
    os_labels = labels.select(
        col("cluster_name").alias("cl_name"), col("os_tag").alias("known_os")
    )
    clusters = (
        build_feed_features(feed)
        .join(build_hardware_features(hosts), "cl_name", "left")
        .join(os_labels, "cl_name", "left")
    )
    scored = cross_fit(
        clusters,
        key="cl_name",
        label=(col("known_os") == WINDOWS).cast("double"),
        categories=["use", "model", "cpumodel"],
        measures={
            "density_level": _log_scale_density(),
            "memory_level": asinh("memorysize"),
        },
        estimator=partial(
            LogisticRegression, family="binomial", regParam=0.03, tol=1e-4
        ),
        response=lambda log_odds: 1 / (1 + exp(-log_odds)),
    )
    probability = coalesce(F.round("prediction", _DECIMALS), lit(0.5))
    predicted_os = when(probability >= 0.5, WINDOWS).otherwise(LINUX)
    return scored.select(
        "cl_name",
        "known_os",
        probability.alias("p_windows"),
        predicted_os.alias("predicted_os"),
    )


def estimate_density(feed: DataFrame, hosts: DataFrame, vms: DataFrame) -> DataFrame:
    """Estimate each feed cluster's vCPUs per core, by ridge regression on workload, hardware and VMs per host."""
    cluster_loads = (
        lookup(get_cluster_members(hosts), count_vms_per_host(vms), "fullname")
        .groupBy(col("cluster_name").alias("cl_name"))
        .agg(count("*").alias("busy_hosts"), avg("active_vms").alias("vms_per_host"))
    )
    clusters = (
        build_feed_features(feed)
        .join(build_hardware_features(hosts), "cl_name", "left")
        .join(cluster_loads, "cl_name", "left")
    )
    scored = cross_fit(
        clusters,
        key="cl_name",
        label=_log_scale_density(),
        categories=["use", "cpumodel"],
        measures={
            f"{name}_level": asinh(name)
            for name in ("vms_per_host", "busy_hosts", "memorysize")
        },
        estimator=partial(LinearRegression, solver="normal", regParam=0.01),
    )
    estimate = F.round(sinh("prediction"), _DECIMALS)
    return scored.select(
        "cl_name",
        col("density").alias("known_density"),
        estimate.alias("estimated_density"),
    )


def _log_scale_density() -> Column:
    """Apply asinh (roughly logarithmic for typical values), since effects on density are multiplicative."""
    return asinh("density")
