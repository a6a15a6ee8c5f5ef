"""Register data directories as external tables for SQL users. Tables are never dropped."""

from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedback_lake.errors import OutputExistsError
from feedback_lake.sources.sinks import write_parquet
from feedback_lake.sources.storage import Location


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_in_predicate(expression: str, values: Iterable[str]) -> str:
    """Build a SQL IN predicate over string literals, or `false` if `values` is empty."""
    literals = ", ".join(map(_quote_literal, values))
    return f"({expression} IN ({literals}))" if literals else "false"


class Namespace:
    """A catalog database of external tables, created at `root` if it does not exist."""

    def __init__(self, spark: SparkSession, name: str, root: str):
        self.spark = spark
        self.name = name
        location = _quote_literal(Location(spark, root).uri())
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(name)} LOCATION {location}"
        )

    @staticmethod
    def exists(spark: SparkSession, name: str) -> bool:
        """Return whether the database exists in the session catalog."""
        return spark.catalog.databaseExists(_quote_identifier(name))

    def qualified(self, table: str) -> str:
        """Return the qualified table name, quoted for use in SQL."""
        return f"{_quote_identifier(self.name)}.{_quote_identifier(table)}"

    def has(self, table: str) -> bool:
        """Return whether the table is registered."""
        return self.spark.catalog.tableExists(self.qualified(table))

    def table(self, table: str) -> DataFrame:
        """Read a table by name."""
        return self.spark.table(self.qualified(table))

    def register(
        self,
        table: str,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Create or refresh an external table over an existing path, and sync its partitions."""
        name = self.qualified(table)
        location = Location(self.spark, path).uri()
        if self.has(table):
            self._require_location(table, location)
            self.spark.catalog.refreshTable(name)
        else:
            clauses = [
                f"CREATE TABLE IF NOT EXISTS {name} ({schema.toNullable().toDDL()})"
            ]
            clauses.append(f"USING {file_format}")
            if options:
                pairs = [
                    f"{_quote_literal(key)} {_quote_literal(value)}"
                    for key, value in options.items()
                ]
                clauses.append(f"OPTIONS ({', '.join(pairs)})")
            if partition_by:
                clauses.append(
                    f"PARTITIONED BY ({', '.join(map(_quote_identifier, partition_by))})"
                )
            self.spark.sql(" ".join([*clauses, f"LOCATION {_quote_literal(location)}"]))
        if partition_by:
            self.spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
        return self.table(table)

    def define_view(
        self, view: str, table: str, columns: Sequence[str], condition: str
    ) -> None:
        """Create or atomically update a view selecting `columns` from rows matching `condition`."""
        selection = (
            f"{', '.join(map(_quote_identifier, columns))} FROM {self.qualified(table)}"
        )
        command = "ALTER VIEW" if self.has(view) else "CREATE VIEW"
        self.spark.sql(
            f"{command} {self.qualified(view)} AS SELECT {selection} WHERE {condition}"
        )

    def require_unused(self, table: str, path: str) -> None:
        """Raise `OutputExistsError` if the table exists or the directory is not empty."""
        if self.has(table):
            raise OutputExistsError(f"table {self.name}.{table} already exists")
        if Location(self.spark, path).names():
            raise OutputExistsError(f"{path} is not empty")

    def create(
        self, table: str, df: DataFrame, path: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a DataFrame as Parquet and register it as a new table."""
        self.require_unused(table, path)
        write_parquet(df, path, partition_by, mode="append")
        return self.register(table, path, df.schema, partition_by)

    def _require_location(self, table: str, location: str) -> None:
        details = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.qualified(table)}")
        table_uri = details.filter("col_name = 'Location'").first()["data_type"]
        if unquote(table_uri).replace(":///", ":/") != unquote(location):
            raise OutputExistsError(
                f"table {self.name}.{table} already points at {table_uri}"
            )
