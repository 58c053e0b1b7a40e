"""Small fleet datasets for tests. All names and values are synthetic."""

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetgauge.policy import CLUSTER_ENTITY, HOST_ENTITY, VM_ENTITY
from fleetgauge.schemas import TABLE_SCHEMAS
from tests.lake_files import EDGE_CASE_FILES

GIB = 1024**3
MB_PER_TB = 1024**2
FIRST_SNAPSHOT_DATE = date(2024, 1, 22)


def timestamp_at(days: float = 0, minutes: float = 0) -> datetime:
    """Return the UTC timestamp at the given offset from the start of the first snapshot date."""
    return datetime(2024, 1, 22, tzinfo=timezone.utc) + timedelta(
        days=days, minutes=minutes
    )


def create_arrow_table(rows: list[tuple], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def create_dataframe(
    spark: SparkSession, rows: list[tuple], table_or_ddl: str
) -> DataFrame:
    """Create a DataFrame using the schema of a named source table or a DDL string."""
    schema = TABLE_SCHEMAS.get(table_or_ddl) or StructType.fromDDL(table_or_ddl)
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_fleet(folder: Path, **tables: list[tuple]) -> str:
    """Write every source table as Parquet. Omitted tables are empty, and short rows are padded with nulls."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def build_linked_tables(
    links: list[tuple], zones: dict[str, str], tiers: dict[str, str] | None = None
) -> dict:
    """Build tables for single-host clusters from ``(cluster, array)`` or ``(cluster, array, TB)`` links."""
    clusters = sorted({link[0] for link in links})
    arrays = sorted({link[1] for link in links})
    sized_links = [(*link, 1)[:3] for link in links]
    return {
        "vm_cluster": [
            (cluster, f"host{key}", f"vm{key}") for key, cluster in enumerate(clusters)
        ],
        "host_dimension": [(key, f"host{key}") for key in range(len(clusters))],
        "storage_dimension": [
            (key, array, (tiers or {}).get(array, "Gold"), "Basalt", "1.0", array)
            for key, array in enumerate(arrays)
        ],
        "date_dimension": [(1, 1, FIRST_SNAPSHOT_DATE)],
        "chargeback_fact": [
            (
                clusters.index(cluster),
                arrays.index(array),
                1,
                1,
                size_tb * MB_PER_TB,
                0,
                timestamp_at(),
            )
            for cluster, array, size_tb in sized_links
        ],
        "tag_assignment": [
            (cluster, zone, CLUSTER_ENTITY) for cluster, zone in zones.items()
        ],
    }


def with_skewed_keys(
    tables: dict[str, list[tuple]], seed: int
) -> dict[str, list[tuple]]:
    """Return the tables with each report join or grouping key set to a hot value in about a third of the rows."""
    rng = random.Random(seed)
    hot_values = {
        "host_hw": {"cluster": "KC1-prod"},
        "vm_inv": {"vmuuid": "clone", "esxihost": "hv1.dc.example"},
        "vm_cluster": {"cluster": "KC1-prod", "esxihost": "hv1", "server": "Vm1"},
        "capacity_feed": {"cl_name": "KC1-prod"},
        "capacity_history": {"cl_name": "KC1-prod"},
        "chargeback_fact": {"hosttk": 1, "storagetk": 1},
        "vm_storage": {"server": "vm1"},
    }

    def skew_row(table, row):
        overrides = {
            column: value
            for column, value in hot_values[table].items()
            if rng.random() < 1 / 3
        }
        return tuple(
            overrides.get(column, value)
            for column, value in zip(TABLE_SCHEMAS[table].names, row)
        )

    return tables | {
        table: [skew_row(table, row) for row in tables[table]] for table in hot_values
    }


def generate_messy_tables(seed: int) -> dict[str, list[tuple]]:
    """A random fleet, dense with nulls, blanks, repeats, ties, dangling keys and malformed numbers."""
    rng = random.Random(seed)

    def with_noise(value, *edge_values):
        return value if rng.random() < 0.88 else rng.choice([None, *edge_values])

    def with_duplicates(rows):
        rows = rows + rng.sample(rows, len(rows) // 15)
        return rng.sample(rows, len(rows))

    def generate_metric(scale):
        edge_values = [
            "",
            " ",
            "nan",
            " NaN ",
            "1d",
            "12,5",
            "Infinity",
            "1e999",
            "1e300",
            "-1e300",
            " +.5e1 ",
            "7\n",
        ]
        return with_noise(
            with_noise(str(rng.randint(-12, 60) * scale), "-1", "5."), *edge_values
        )

    def generate_feed_row(cluster):
        workload = with_noise(rng.choice(["Web", "Database"]), "", " ")
        location = with_noise(rng.choice(["North", "South"]), "")
        return (
            with_noise(cluster, ""),
            workload,
            generate_metric(GIB * 321 // 8),
            generate_metric(GIB // 8),
            generate_metric(0.25),
            location,
        )

    prefixes = [
        "KC1",
        "KC3",
        "KC4",
        "LS1",
        "LS5",
        "LS6",
        "RV7",
        "kc8",
        "K",
        "",
        "NSX",
        "Zürich",
        "移行",
    ]
    suffixes = ["", "-", "-prod", "-db-east", "-ESXC", '-lab, "blue"']
    clusters = rng.sample(
        [prefix + suffix for prefix in prefixes for suffix in suffixes], 30
    )
    cluster_by_host = {
        f"{rng.choice(['hv', 'HV'])}{number}.dc.example": rng.choice(clusters)
        for number in range(130)
    }
    hosts = list(cluster_by_host)
    vms = [f"Vm{number}" for number in range(200)] + ["PRÜFUNG", ""]
    day_offsets = {key: rng.randrange(12) for key in range(100, 103)} | {
        key: (key * 5) % 12 for key in range(12)
    }
    arrays_by_cluster = {
        cluster: rng.sample(range(42), rng.randint(1, 4)) for cluster in clusters
    }
    volumes = [
        (key, array)
        for key, host in enumerate(hosts)
        for array in arrays_by_cluster[cluster_by_host[host]]
    ]

    host_hw = [
        (
            with_noise("vc1", "vc2"),
            with_noise(cluster_by_host[host], rng.choice(clusters)),
            with_noise(host),
            with_noise("M1", "M2", "M1 ", "m1"),
            with_noise("CPU-10", "CPU-9"),
            with_noise(512.0, 0.0, -0.0, 255.91, -64.0),
            with_noise("evc-a", "evc-b", ""),
        )
        for host in hosts + rng.sample(hosts, 6)
    ]
    vm_inv = [
        (
            with_noise(f"u{rng.randrange(700)}", "", "clone", "clone"),
            with_noise(rng.choice(hosts[8:]), "unknown", hosts[0]),
            with_noise(1, 0, 0, 2),
            with_noise(timestamp_at(rng.randint(-6, 14), rng.choice([0, 300, 1439]))),
        )
        for _ in range(700)
    ]
    vm_cluster = [
        (
            with_noise(cluster_by_host[host], rng.choice(clusters)),
            with_noise(
                host, host.upper(), host.split(".")[0], f" {host}", "", f"{host}.other"
            ),
            with_noise(rng.choice(vms)),
        )
        for host in rng.choices(hosts, k=300)
    ]
    entities_by_type = {
        CLUSTER_ENTITY: clusters + clusters[:5] + ["gone"],
        HOST_ENTITY: hosts[::2],
        VM_ENTITY: vms + vms[:40],
    }
    tag_assignment = [
        (
            with_noise(entity),
            with_noise(rng.choice(tags), "fz1", "FZ2 ", " linux", "Backup"),
            with_noise(entity_type, "Folder"),
        )
        for entity_type, entities in entities_by_type.items()
        for entity in entities
        for tags in (("FZ1", "FZ2"), ("Linux", "Windows"))
    ]
    chargeback_fact = [
        (
            with_noise(host, 999),
            with_noise(array, 999),
            with_noise(key, 999),
            with_noise(1, 0, 1, 1),
            with_noise((array % 5) * MB_PER_TB + 32768, 0, -32768, 7 * MB_PER_TB),
            with_noise(
                array * 9000 + day * 700 + rng.randrange(3) * 40, -1, 9 * MB_PER_TB
            ),
            timestamp_at(
                day + (rng.random() < 0.1),
                rng.choice([0, 30, 60.5, 61, 95, 125, 700, 1425]),
            ),
        )
        for host, array in volumes
        for key, day in day_offsets.items()
        if rng.random() < 0.9
    ]
    storage_dimension = [
        (
            key,
            with_noise(f"ARR{key}" if key % 8 else None, "ARR1", "", 'A, "b"\\'),
            with_noise(rng.choice(["Gold", "Silver"]), "", "gold", "NULL"),
            with_noise("Basalt", "SVC", "svc"),
            with_noise("8.2", "9 ONTAP b", "8 7-Mode", "ontap"),
            with_noise(f"sn{key}", "N/A", "n/a"),
        )
        for key in range(40)
    ]
    return {
        "host_hw": with_duplicates(host_hw),
        "vm_inv": with_duplicates(vm_inv),
        "vm_cluster": with_duplicates(vm_cluster),
        "tag_assignment": with_duplicates(tag_assignment),
        "capacity_feed": with_duplicates(
            [
                generate_feed_row(cluster)
                for cluster in clusters[4:] + clusters[:12] + ["new"]
            ]
        ),
        "capacity_history": with_duplicates(
            [
                (
                    *generate_feed_row(name),
                    timestamp_at(rng.randrange(14), rng.choice([0, 330])),
                )
                for name in clusters * 22
            ]
        ),
        "chargeback_fact": with_duplicates(chargeback_fact),
        "host_dimension": [
            (
                key,
                with_noise(
                    host.replace(".dc", ".SAN"),
                    "N/A",
                    "",
                    f"x{host}",
                    host[1:],
                    hosts[9],
                ),
            )
            for key, host in enumerate(hosts)
        ],
        "storage_dimension": storage_dimension,
        "date_dimension": [
            (
                key,
                1 if key in (2, 100) else with_noise(0),
                FIRST_SNAPSHOT_DATE + timedelta(days=day),
            )
            for key, day in day_offsets.items()
        ]
        + [(200, None, FIRST_SNAPSHOT_DATE + timedelta(days=20)), (-1, 0, date.min)],
        "lake_files": EDGE_CASE_FILES,
        "vm_storage": with_duplicates(
            [
                (with_noise(vm.lower(), vm), with_noise(rng.randrange(64) / 16))
                for vm in rng.choices(vms, k=220)
            ]
        ),
        "vm_sizing": [
            (
                f"u{number}",
                with_noise(4, 0),
                with_noise(with_noise(2**16, 2**20), 2**16, 0, -1),
            )
            for number in range(690)
        ],
        "array_capacity": [
            (key, with_noise("North", "NORTH"), with_noise(rng.randrange(60), 0))
            for key in range(3, 44)
        ],
    }
