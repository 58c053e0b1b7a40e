"""Declared schemas of the source tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
FLAG = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_FEED_COLUMNS = {
    "cl_name": TEXT,
    "functionality": TEXT,
    "mem_capacity_allocable_c": TEXT,
    "stg_capacity_allocable_c": TEXT,
    "vcpu_density": TEXT,
    "datacenter": TEXT,
}

# Table schemas grouped by source system.
SCHEMAS_BY_SYSTEM = {
    "inventory": {
        "host_hw": _build_schema(
            vcenter=TEXT,
            cluster=TEXT,
            fullname=TEXT,
            model=TEXT,
            cpumodel=TEXT,
            memorysize=DOUBLE,
            evcmodecluster=TEXT,
        ),
        "vm_inv": _build_schema(
            vmuuid=TEXT, esxihost=TEXT, isactive=FLAG, recordedat=TIMESTAMP
        ),
        "vm_cluster": _build_schema(cluster=TEXT, esxihost=TEXT, server=TEXT),
        "tag_assignment": _build_schema(entity=TEXT, tagname=TEXT, entitytype=TEXT),
    },
    "feed": {
        "capacity_feed": _build_schema(**_FEED_COLUMNS),
        "capacity_history": _build_schema(**_FEED_COLUMNS, pulledat=TIMESTAMP),
    },
    "warehouse": {
        "chargeback_fact": _build_schema(
            hosttk=BIGINT,
            storagetk=BIGINT,
            datetk=BIGINT,
            mappedbyvm=FLAG,
            provisionedcapacitymb=BIGINT,
            usedcapacitymb=BIGINT,
            loadedat=TIMESTAMP,
        ),
        "host_dimension": _build_schema(tk=BIGINT, name=TEXT),
        "storage_dimension": _build_schema(
            tk=BIGINT,
            alias=TEXT,
            tier=TEXT,
            family=TEXT,
            microcodeversion=TEXT,
            name=TEXT,
        ),
        "date_dimension": _build_schema(tk=BIGINT, latest=FLAG, fulldate=DATE),
        "vm_storage": _build_schema(server=TEXT, vmallocatedtb=DOUBLE),
    },
    "lake": {
        "lake_files": _build_schema(filepath=TEXT, file_format=TEXT, filetext=TEXT),
    },
    "register": {
        "array_capacity": _build_schema(
            storagetk=BIGINT, datacenter=TEXT, capacitytb=BIGINT
        ),
        "vm_sizing": _build_schema(vmuuid=TEXT, vcpus=IntegerType(), memorymb=BIGINT),
    },
}

TABLE_SCHEMAS = {
    name: schema
    for tables in SCHEMAS_BY_SYSTEM.values()
    for name, schema in tables.items()
}

# Required only by the history and streaming jobs. The other reports work without these columns.
OPTIONAL_COLUMNS = frozenset({"recordedat", "loadedat", "fulldate"})

# Schemas matching the headers of the host files (TSV) and VM files (CSV) in the data lake.
HOST_FILE_SCHEMA = _build_schema(
    vcenter=TEXT,
    Cluster=TEXT,
    FullName=TEXT,
    Model=TEXT,
    CPUModel=TEXT,
    MemorySize=DOUBLE,
    EVCModeCluster=TEXT,
)
VM_FILE_SCHEMA = _build_schema(
    Server=TEXT, ESXiHost=TEXT, IsActive=BIGINT, VMAllocatedTB=DOUBLE, Notes=TEXT
)
