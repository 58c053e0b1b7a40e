"""Atomic full reload of a database table over JDBC."""

from contextlib import closing, suppress
from dataclasses import dataclass
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fleetgauge.errors import LoadError
from fleetgauge.sources.jdbc import JdbcSource
from fleetgauge.workspace import materialize

# Dialects in which TRUNCATE can be rolled back. Elsewhere it commits implicitly, so DELETE is used instead.
_TRANSACTIONAL_TRUNCATE_DIALECTS = ("postgresql", "sqlserver")
_MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class JdbcTarget:
    """An existing database table to reload. The account needs permission to create tables in the same schema.

    Spark's JDBC writer commits each partition separately, so executors first load a staging table in parallel.
    A single database transaction then empties the target and inserts the staged rows.
    """

    database: JdbcSource
    table: str

    def schema(self) -> StructType:
        return self.database.query(f"SELECT * FROM {self.table}").schema

    def replace(self, df: DataFrame) -> None:
        df = materialize(df)
        expected_count = df.count()
        if not any(self._load(df, expected_count) for _ in range(_MAX_ATTEMPTS)):
            raise LoadError(
                f"The staging table never held exactly the {expected_count} rows written to it"
            )

    def _load(self, df: DataFrame, expected_count: int) -> bool:
        """Load the target through a staging table, returning False if the staged row count does not match.

        Rows can be staged twice, for example when an executor is lost just after committing.
        """
        staging_table = f"{self.table}_{uuid4().hex[:8]}"
        write_options = {
            "batchsize": 10_000,
            **self.database.options,
            "numPartitions": self.database.connections,
        }
        try:
            df.write.format("jdbc").options(
                **write_options, url=self.database.url, dbtable=staging_table
            ).save()
            if (
                self.database.query(
                    f"SELECT COUNT(*) AS staged FROM {staging_table}"
                ).first()[0]
                != expected_count
            ):
                return False
            clear_command = (
                "TRUNCATE TABLE"
                if self.database.dialect in _TRANSACTIONAL_TRUNCATE_DIALECTS
                else "DELETE FROM"
            )
            self.execute(
                f"{clear_command} {self.table}",
                f"INSERT INTO {self.table} SELECT * FROM {staging_table}",
            )
            return True
        finally:
            # The staging table may not exist, and a failed DROP must not mask the original error.
            with suppress(Py4JJavaError):
                self.execute(f"DROP TABLE {staging_table}")

    def execute(self, *statements: str) -> None:
        """Run statements in one database transaction."""
        java = self.database.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.database.options.items():
            properties.setProperty(key, str(value))
        with closing(
            java.sql.DriverManager.getConnection(self.database.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as cursor:
                    for statement in statements:
                        cursor.execute(statement)
                connection.commit()
            except Exception:
                connection.rollback()
                raise
