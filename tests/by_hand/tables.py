"""Helpers for building small test tables."""

from datetime import date, timedelta

from fleetgauge.policy import CLUSTER_ENTITY
from tests.fleets import FIRST_SNAPSHOT_DATE, GIB


def make_date(day_offset: int) -> date:
    return FIRST_SNAPSHOT_DATE + timedelta(days=day_offset)


def make_date_rows(num_days: int, latest: int) -> list[tuple]:
    """Build date dimension rows keyed by day offset from the first snapshot date."""
    return [
        (day_offset, int(day_offset == latest), make_date(day_offset))
        for day_offset in range(num_days)
    ]


def tags(
    tags_by_entity: dict[str, str], entity_type: str = CLUSTER_ENTITY
) -> list[tuple]:
    """Expand each entity's comma-separated tags into tag assignment rows."""
    return [
        (entity, tag, entity_type)
        for entity, entity_tags in tags_by_entity.items()
        for tag in entity_tags.split(",")
    ]


def make_host(
    cluster, name, model="M", cpu="C", memory=100.0, vcenter="vc", mode="evc"
) -> tuple:
    return vcenter, cluster, name, model, cpu, memory, mode


def make_array(
    key, alias, tier="Gold", family="Basalt", microcode="1.0", name="device"
) -> tuple:
    return key, alias, tier, family, microcode, name


def make_feed_row(
    cluster, memory_gb, datacenter="North", use="Web", storage_gb=None, density=None
) -> tuple:
    memory_bytes, storage_bytes = (
        None if size_gb is None else str(size_gb * GIB)
        for size_gb in (memory_gb, storage_gb)
    )
    return cluster, use, memory_bytes, storage_bytes, density, datacenter


def make_one_vm_per_host(hosts: list[tuple]) -> list[tuple]:
    return [(f"vm on {name}", name, 1) for _, _, name, *_ in hosts]
