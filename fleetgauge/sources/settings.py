"""Parse the settings file, which defines source system locations and site-specific scope rules.

Each system (``inventory``, ``feed``, ``warehouse``, ``lake``, ``register``) has an INI section for either a folder::

    [feed]
    path = abfss://exports@account.dfs.core.windows.net/capacity
    format = csv

or a database::

    [inventory]
    url = jdbc:sqlserver://inventory.example.com;databaseName=estate
    user = reporting
    connections = 16
    table.host_hw = dbo.hardware
    split.vm_inv = esxihost

Set ``nulls_omitted = true`` for a JSON folder whose writer omits null fields. CSV files without quoted line breaks
are read in parallel splits with ``multiLine = false``, which is passed to Spark's reader like any other extra key.
``[policy]`` overrides fields of ``Policy``, with one list item per line.
"""

from collections.abc import Mapping
from configparser import ConfigParser
from dataclasses import fields

from pyspark.sql import SparkSession

from fleetgauge.errors import SourceError
from fleetgauge.policy import Policy
from fleetgauge.schemas import SCHEMAS_BY_SYSTEM
from fleetgauge.sources.base import Source
from fleetgauge.sources.folder import FolderSource
from fleetgauge.sources.jdbc import PARTITION_COLUMNS, JdbcSource


class Settings:
    """Settings parsed from a file on the machine that submits the job."""

    def __init__(self, path: str):
        self._path = path
        # Disable interpolation so passwords can contain percent signs; JDBC property names are case-sensitive.
        self._parser = ConfigParser(interpolation=None)
        self._parser.optionxform = str
        if not self._parser.read(path, encoding="utf-8-sig"):
            raise SourceError(f"Cannot read the settings file {path}")

    def section(self, name: str) -> dict[str, str]:
        if name not in self._parser:
            raise SourceError(f"{self._path} has no [{name}] section")
        return dict(self._parser[name])

    def sources(self, spark: SparkSession) -> dict[str, Source]:
        """Build a source for each configured system."""
        return {
            system: self._source(spark, system)
            for system in SCHEMAS_BY_SYSTEM
            if system in self._parser
        }

    def database(self, spark: SparkSession, name: str) -> JdbcSource:
        """Build the JDBC source configured in the named section."""
        source = self._source(spark, name)
        if not isinstance(source, JdbcSource):
            raise SourceError(f"[{name}] in {self._path} needs a url")
        return source

    def policy(self) -> Policy:
        if "policy" not in self._parser:
            return Policy()
        section = self._parser["policy"]
        rule_types = {rule.name: rule.type for rule in fields(Policy)}
        if (
            unknown := section.keys()
            - rule_types.keys()
            - self._parser.defaults().keys()
        ):
            raise SourceError(
                f"Unknown rules in [policy]: {', '.join(sorted(unknown))}"
            )
        return Policy(
            **{
                rule: (
                    section.getboolean(rule)
                    if rule_type is bool
                    else tuple(section[rule].strip().splitlines())
                )
                for rule, rule_type in rule_types.items()
                if rule in section
            }
        )

    def _source(self, spark: SparkSession, system: str) -> Source:
        section = self.section(system)
        options = {
            key: value
            for key, value in section.items()
            if not key.startswith(("table.", "split."))
        }
        if "url" in options:
            url = options.pop("url")
            connections = int(options.pop("connections", JdbcSource.connections))
            split_columns = {
                **PARTITION_COLUMNS,
                **_get_prefixed_options(section, "split."),
            }
            return JdbcSource(
                spark,
                url,
                options,
                _get_prefixed_options(section, "table."),
                split_columns,
                connections,
            )
        if "path" in options:
            folder = options.pop("path")
            file_format = options.pop("format", FolderSource.file_format)
            options.pop("nulls_omitted", None)
            nulls_omitted = self._parser[system].getboolean(
                "nulls_omitted", FolderSource.nulls_omitted
            )
            return FolderSource(spark, folder, file_format, options, nulls_omitted)
        raise SourceError(f"[{system}] in {self._path} needs a url or a path")


def _get_prefixed_options(section: Mapping[str, str], prefix: str) -> dict[str, str]:
    return {
        key.removeprefix(prefix): value
        for key, value in section.items()
        if key.startswith(prefix)
    }
