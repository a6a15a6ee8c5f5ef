"""Versioned outputs with atomic commits, so readers never see a partial write.

Each write goes to a new `version=N` directory and is published once its manifest exists. An
interrupted job leaves a directory without a manifest, which readers ignore. Tables that must be
committed together form a `Lake`, whose single manifest records the current version of each. Nothing
is overwritten or deleted. Concurrent writers to the same output are not supported.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from feedback_lake.errors import LakeError, OutputExistsError
from feedback_lake.operators.frames import from_dicts
from feedback_lake.sources.catalog import Namespace, sql_in_predicate
from feedback_lake.sources.sinks import partition_path, read_parquet, write_parquet
from feedback_lake.sources.storage import Location

MANIFEST = "_manifest.json"
FILE_COLUMN = "_file"


class Versions:
    """The numbered version directories under a root path."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)

    def folder(self, version: int) -> Location:
        """Return the directory for a version."""
        return self.root / f"version={version}"

    def started(self) -> list[int]:
        """Return all version numbers, published or not, in descending order."""
        matches = [
            re.fullmatch(r"version=(\d+)", name)
            for name in self.root.names("version=*")
        ]
        return sorted((int(match[1]) for match in matches if match), reverse=True)

    def is_published(self, version: int) -> bool:
        """Return whether a version's manifest exists."""
        return (self.folder(version) / MANIFEST).exists()

    def latest(self) -> int | None:
        """Return the highest published version, if any."""
        return next(filter(self.is_published, self.started()), None)

    def next_number(self) -> int:
        """Return the next version number, skipping those used by incomplete writes."""
        return max(self.started(), default=0) + 1

    def manifest(self, version: int | None = None) -> dict[str, Any]:
        """Return a version's manifest (default: latest), or an empty dict if none is published."""
        version = version or self.latest()
        return (self.folder(version) / MANIFEST).read_json() if version else {}

    def publish(self, version: int, manifest: dict[str, Any]) -> None:
        """Publish a version by atomically writing its manifest."""
        (self.folder(version) / MANIFEST).commit_json(manifest)

    def make_current(self, version: int, **metadata: Any) -> None:
        """Point readers at a published version, possibly an older one, recording audit metadata."""
        if not self.is_published(version):
            raise LakeError(f"{self.root} has no version {version}")
        pointer_log = self._marks()
        pointer_log.publish(
            pointer_log.next_number(), {"current_version": version, **metadata}
        )

    def marked(self) -> int | None:
        """Return the version last set by `make_current`, if any."""
        return self._marks().manifest().get("current_version")

    def _marks(self) -> "Versions":
        return Versions(self.spark, str(self.root / "_current"))


class VersionedTable(Versions):
    """A Parquet table whose manifest maps each partition to the versions that contain its rows.

    The manifest also lists retired files: files in those versions that have since been rewritten.
    """

    def __init__(
        self, spark: SparkSession, root: str, partition_by: Sequence[str] = ()
    ):
        super().__init__(spark, root)
        self.partition_by = tuple(partition_by)
        parent, _, self.name = self.root.uri().rpartition("/")
        self._lake = Lake(spark, f"{parent}/")

    def latest(self) -> int | None:
        """Return the version published by the lake, or a standalone table's highest published one."""
        lake_versions = self._lake.versions()
        return (
            lake_versions[self.name] if self.name in lake_versions else super().latest()
        )

    def read(
        self, version: int | None = None, only: Iterable[Sequence] | None = None
    ) -> DataFrame:
        """Read a snapshot as of `version` (default: latest). Later commits do not affect it."""
        return self.read_with_files(version, only).drop(FILE_COLUMN)

    def read_or_empty(
        self, schema: StructType, only: Iterable[Sequence] | None = None
    ) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if nothing is committed yet."""
        return (
            self.read(only=only)
            if self.latest()
            else from_dicts(self.spark, [], schema)
        )

    def read_with_files(
        self, version: int | None = None, only: Iterable[Sequence] | None = None
    ) -> DataFrame:
        """Read a snapshot with each row's source file in `_file`. Filtering on it prunes files.

        If `only` specifies partitions by their values, file listing is limited to those partitions.
        """
        manifest = self.manifest(version)
        if not manifest:
            raise FileNotFoundError(f"{self.root} holds no finished version")
        partitions = manifest["partitions"]
        if only is not None:
            partitions = {path: partitions.get(path, []) for path in self._paths(only)}
        return self._read(manifest, partitions)

    def partitions(self) -> list[list[str]]:
        """Return the values of each partition in the latest version, as strings."""
        return [
            _parse_partition_values(path)
            for path in self.manifest().get("partitions", {})
        ]

    def read_written(self, version: int) -> DataFrame:
        """Read only the rows written by `version`."""
        manifest = self.manifest(version)
        written_paths = [
            path
            for path, versions in manifest["partitions"].items()
            if version in versions
        ]
        return self._read(manifest, dict.fromkeys(written_paths, [version])).drop(
            FILE_COLUMN
        )

    def stage(
        self,
        rows: DataFrame,
        only: Iterable[Sequence] | None = None,
        retire: Sequence[str] = (),
        grouped: bool = False,
        **metadata: Any,
    ) -> int:
        """Write a version that replaces the table with `rows`, adding `metadata` to its manifest.

        If `only` is given, the rows replace just those partitions and the files in `retire`, and
        are appended to the remaining data. In a lake, the version is not visible until committed.
        Rows already clustered by partition (`grouped`) are written without a shuffle.
        """
        if any(
            not name.startswith(("version=", "_", ".")) for name in self.root.names()
        ):
            raise OutputExistsError(
                f"{self.root} holds files that are not part of a version"
            )
        base_manifest = {} if only is None else self.manifest()
        partitions = base_manifest.get("partitions", {})
        for path in self._paths(only or ()):
            partitions.pop(path, None)
        retired_files = [
            file
            for file in base_manifest.get("retired", [])
            if _partition_dir(file) in partitions
        ]
        version = self.next_number()
        write_parquet(
            rows, str(self.folder(version)), self.partition_by, grouped=grouped
        )
        for path in self._written_partitions(version):
            partitions.setdefault(path, []).append(version)
        schema = rows.schema.jsonValue()
        base_fields = base_manifest.get("schema", schema)["fields"]
        schema["fields"] += [
            field for field in base_fields if field["name"] not in rows.columns
        ]
        layout = {
            "partition_by": self.partition_by,
            "partitions": partitions,
            "retired": [*retired_files, *sorted(retire)],
            "schema": schema,
        }
        self.publish(version, metadata | layout)
        return version

    def commit(self, version: int) -> int:
        """Make a staged version visible to readers."""
        if self.latest() != version:
            self._lake.publish({self.name: version})
        return version

    def replace(
        self, rows: DataFrame, only: Iterable[Sequence] | None = None, **metadata: Any
    ) -> int:
        """Stage and commit `rows`, replacing the whole table or just the partitions in `only`."""
        return self.commit(self.stage(rows, only, **metadata))

    def compact(self, max_versions: int) -> int:
        """Rewrite partitions that span more than `max_versions` versions and return their count."""
        partitions = self.manifest()["partitions"].items()
        fragmented = [
            _parse_partition_values(path)
            for path, versions in partitions
            if len(versions) > max_versions
        ]
        if fragmented:
            self.replace(
                self.read(only=fragmented), fragmented, same_rows_as=self.last_change()
            )
        return len(fragmented)

    def last_change(self) -> int | None:
        """Return the latest version that was not a compaction."""
        return self.manifest().get("same_rows_as") or self.latest()

    def register(self, namespace: Namespace, version: int | None = None) -> None:
        """Register a catalog table over all data files and a view filtered to one snapshot."""
        manifest = self.manifest(version)
        schema = StructType.fromJson(manifest["schema"])
        partition_by = manifest["partition_by"]
        files_table = f"{self.name}_files"
        partition_cols = ["version", *partition_by]
        versioned_schema = StructType([*schema, StructField("version", LongType())])
        namespace.register(
            files_table, str(self.root), versioned_schema, partition_cols
        )
        active_partitions = [
            "/".join([str(v), *_parse_partition_values(path)])
            for path, versions in manifest["partitions"].items()
            for v in versions
        ]
        condition = sql_in_predicate(
            f"concat_ws('/', {', '.join(partition_cols)})", active_partitions
        )
        if manifest["retired"]:
            condition += f" AND NOT {sql_in_predicate(_relative_path_sql(partition_by), manifest['retired'])}"
        namespace.define_view(self.name, files_table, schema.names, condition)

    def superseded_folders(self) -> list[str]:
        """List older directories the latest version does not reference, for retention cleanup."""
        latest_version = self.latest() or 0
        referenced = {
            v
            for versions in self.manifest().get("partitions", {}).values()
            for v in versions
        }
        return [
            str(self.folder(v))
            for v in self.started()
            if v < latest_version and v not in referenced
        ]

    def _paths(self, partitions: Iterable[Sequence]) -> list[str]:
        return [partition_path(self.partition_by, values) for values in partitions]

    def _written_partitions(self, version: int) -> list[str]:
        paths = [""]
        for column in self.partition_by:
            paths = [
                f"{parent}{name}/"
                for parent in paths
                for name in (self.folder(version) / parent).names(f"{column}=*")
            ]
        return paths

    def _read(
        self, manifest: dict[str, Any], partitions: Mapping[str, list[int]]
    ) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        paths = [
            f"{self.folder(v)}/{path}"
            for path, versions in partitions.items()
            for v in versions
        ]
        if not paths:
            return from_dicts(self.spark, [], schema).selectExpr(
                "*", f"'' AS {FILE_COLUMN}"
            )
        reader = self.spark.read.schema(schema).option("basePath", str(self.root))
        file_expr = f"{_relative_path_sql(manifest['partition_by'])} AS {FILE_COLUMN}"
        df = reader.parquet(*paths).selectExpr(*schema.names, file_expr)
        return df.filter(f"NOT {sql_in_predicate(FILE_COLUMN, manifest['retired'])}")


class Lake:
    """Versioned tables in one directory, whose staged versions are published in one atomic commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Location(spark, root)
        self.states = Versions(spark, str(self.root / "_states"))

    def versions(self) -> dict[str, int | None]:
        """Return the published version of each member table."""
        return self.states.manifest().get("tables", {})

    def member(self, name: str, partition_by: Sequence[str] = ()) -> VersionedTable:
        """Get or add a member table. Its staged versions are not visible until published."""
        table = VersionedTable(self.spark, str(self.root / name), partition_by)
        if name not in self.versions():
            self.publish({name: table.latest()})
        return table

    def publish(self, versions: Mapping[str, int | None], **metadata: Any) -> None:
        """Atomically publish the given table versions, preserving other tables and metadata."""
        state = self.states.manifest()
        state |= metadata | {"tables": state.get("tables", {}) | dict(versions)}
        self.states.publish(self.states.next_number(), state)
        for namespace in state.get("namespaces", []):
            if Namespace.exists(self.spark, namespace):
                self._show(Namespace(self.spark, namespace, str(self.root)), versions)

    def register(self, namespace: Namespace) -> None:
        """Register the published tables as SQL views that are refreshed on each later publish."""
        namespaces = {*self.states.manifest().get("namespaces", []), namespace.name}
        self.publish(self.versions(), namespaces=sorted(namespaces))

    def read(self, schemas: Mapping[str, StructType]) -> list[DataFrame]:
        """Read tables from one consistent snapshot. Plain Parquet directories are also supported."""
        versions = self.versions()
        return [
            read_current(self.spark, str(self.root / name), schema, versions.get(name))
            for name, schema in schemas.items()
        ]

    def _show(self, namespace: Namespace, versions: Mapping[str, int | None]) -> None:
        """Refresh views one at a time, in the order their tables were added to the lake."""
        for name in self.versions():
            if version := versions.get(name):
                VersionedTable(self.spark, str(self.root / name)).register(
                    namespace, version
                )


def read_current(
    spark: SparkSession, path: str, schema: StructType, version: int | None = None
) -> DataFrame:
    """Read a plain Parquet directory, or a versioned table as of `version` (default: latest)."""
    table = VersionedTable(spark, path)
    if table.started():
        return table.read(version).select(*schema.names)
    return read_parquet(spark, path, schema)


def _relative_path_sql(partition_by: Sequence[str]) -> str:
    """Return SQL for a file's percent-encoded, version-relative path (unique across versions)."""
    return f"substring_index(_metadata.file_path, '/', -{len(partition_by) + 1})"


def _partition_dir(file_path: str) -> str:
    return unquote(file_path[: file_path.rfind("/") + 1])


def _parse_partition_values(path: str) -> list[str]:
    return [unquote(part.partition("=")[2]) for part in path.split("/") if part]
