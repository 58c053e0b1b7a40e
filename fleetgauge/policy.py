"""Site conventions: scope rules for clusters and arrays, and tag names."""

from dataclasses import dataclass

# Tags used by the reports, and the entity types they are assigned to.
ZONE_TAGS = ("FZ1", "FZ2")
OS_TAGS = ("Linux", "Windows")
REPORTED_TAGS = ZONE_TAGS + OS_TAGS
CLUSTER_ENTITY = "ClusterComputeResource"
HOST_ENTITY = "HostSystem"
VM_ENTITY = "VirtualMachine"

FZ1, FZ2 = ZONE_TAGS
LINUX, WINDOWS = OS_TAGS


@dataclass(frozen=True)
class Policy:
    """Scope rules for the reports. Every field can be set in the ``[policy]`` section of a settings file."""

    # Clusters whose name contains any of these substrings are excluded from the inventory extract.
    excluded_cluster_marks: tuple[str, ...] = ("ESXC",)

    # Base names of template, maintenance and infrastructure clusters, which are excluded from the audit.
    excluded_base_names: tuple[str, ...] = (
        "Compute",
        "KC2",
        "LSSSA2",
        "Maint temp",
        "Maintenance02",
        "Maintenance101",
        "Maintenance102",
        "NSX",
        "Templates",
        "templates",
        "VIO",
    )

    # Arrays in these families, or whose microcode version contains any of these substrings, are reported separately.
    excluded_families: tuple[str, ...] = ("SVC",)
    excluded_microcode_marks: tuple[str, ...] = ("ONTAP", "7-Mode")

    # Placeholder names the warehouse uses for capacity that belongs to no real host or array.
    placeholder_names: tuple[str, ...] = ("N/A",)

    # Two-letter cluster name prefixes that identify a site.
    sites: tuple[str, ...] = ("KC", "LS")

    # Match host names, tags, exclusion substrings and families as a case-insensitive database would.
    ignore_case: bool = False


DEFAULT_POLICY = Policy()
