"""Publish a job's tables atomically, so that readers never see a partial run.

Each run writes Parquet to its own folder, ``<root>/<number>-<token>/``, and commits by writing a manifest
there last. Readers use the highest-numbered folder that has a manifest. Nothing is overwritten:
an interrupted run leaves the previous version intact, and a rerun does not duplicate rows.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import islice
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierfit.frames import create_report_df, union_all
from tierfit.functions import sql
from tierfit.session import resolve_output_dir, run_concurrently
from tierfit.sources.files import FileStore

PARTS_PER_MERGE = 4
# Compaction includes an older part if it is at most this many times the combined size of all newer parts.
_SIMILAR_SIZE_RATIO = 1.25

_MANIFEST = "_manifest.json"
_VERSION_DIR_GLOB = "[0-9]" * 10 + "-" + "[0-9a-f]" * 8
_DESTINATION = "destination"


@dataclass
class Version:
    """The tables and small JSON documents of one run, stored in the folder ``name`` under ``root``."""

    spark: SparkSession
    root: str
    name: str
    tables: dict[str, dict] = field(default_factory=dict)
    documents: dict[str, Any] = field(default_factory=dict)

    @property
    def path(self) -> str:
        """The path to this version's folder."""
        return f"{self.root}/{self.name}"

    def write(self, table: str, df: DataFrame) -> None:
        """Write ``df`` as a table. Local DataFrames, such as reports, are coalesced to avoid one file per core."""
        (df.coalesce(1) if df.isLocal() else df).write.parquet(f"{self.path}/{table}")
        self._record(table, df.schema, [f"{self.name}/{table}"])

    def extend(
        self,
        table: str,
        previous: Version | None,
        compact: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append a newly written table as a part after its existing parts in ``previous``, without copying them.

        The newest parts are merged, applying ``compact`` if given, once ``PARTS_PER_MERGE`` are of similar size.
        This size-tiered compaction keeps both the part count and write amplification logarithmic.
        """
        entry = self.tables[table]
        file_store = FileStore(self.spark, self.root)
        folders = entry["folders"] = [
            *(previous.tables[table]["folders"] if previous else ()),
            *entry["folders"],
        ]
        merge_candidates, total_size = [], 0
        for folder in reversed(folders):
            if (size := file_store.size(folder)) > _SIMILAR_SIZE_RATIO * total_size > 0:
                break
            merge_candidates = [folder, *merge_candidates]
            total_size = total_size + size
        if len(merge_candidates) >= PARTS_PER_MERGE:
            df = self._read(entry["schema"], merge_candidates)
            (compact(df) if compact else df).hint("rebalance").write.parquet(
                f"{self.path}/{table}_merged"
            )
            entry["folders"] = [
                *folders[: -len(merge_candidates)],
                f"{self.name}/{table}_merged",
            ]

    def write_all(self, **tables: DataFrame) -> None:
        """Write several independent tables concurrently."""
        run_concurrently(
            self.spark,
            *(partial(self.write, table, df) for table, df in tables.items()),
        )

    def write_split(
        self,
        folder: str,
        df: DataFrame,
        destination: Column,
        tables: Mapping[str, Sequence[str]],
    ) -> None:
        """Compute ``df`` once and route each row to the table named by ``destination``.

        ``tables`` maps each table to its columns. Values in other columns are never written to that table's files.
        """
        routed_df = df.withColumn(_DESTINATION, destination)
        select_exprs = []
        for column in dict.fromkeys(
            column for columns in tables.values() for column in columns
        ):
            name = sql.name(column)
            target_tables = [
                sql.text(table)
                for table, columns in tables.items()
                if column in columns
            ]
            masked_expr = f"IF({_DESTINATION} IN ({', '.join(target_tables)}), {name}, NULL) AS {name}"
            select_exprs.append(
                name if len(target_tables) == len(tables) else masked_expr
            )
        partition_dirs = self._write_partitions(
            folder, routed_df.selectExpr(_DESTINATION, *select_exprs), _DESTINATION
        )
        for table, columns in tables.items():
            schema = StructType([df.schema[column] for column in columns])
            self._record(
                table,
                schema,
                [partition_dirs[table]] if table in partition_dirs else [],
            )

    def read(self, table: str) -> DataFrame:
        """Read a table from this version."""
        if table not in self.tables:
            raise LookupError(f"{self.path} holds no table named {table!r}")
        return self._read(**self.tables[table])

    def read_together(self, *tables: str) -> DataFrame:
        """Union several tables, filling missing columns with nulls."""
        return union_all(map(self.read, tables))

    def _write_partitions(
        self, folder: str, df: DataFrame, column: str
    ) -> dict[str, str]:
        df.write.parquet(f"{self.path}/{folder}", partitionBy=column)
        partition_names = FileStore(self.spark, f"{self.path}/{folder}").names(
            f"{column}=*"
        )
        return {
            name.removeprefix(f"{column}="): f"{self.name}/{folder}/{name}"
            for name in partition_names
        }

    def _read(self, schema: dict, folders: Sequence[str]) -> DataFrame:
        struct = StructType.fromJson(schema)
        paths = [f"{self.root}/{folder}" for folder in folders]
        return (
            self.spark.read.schema(struct).parquet(*paths)
            if paths
            else create_report_df(self.spark, [], struct)
        )

    def _record(self, table: str, schema: StructType, folders: list[str]) -> None:
        self.tables[table] = {"folders": folders, "schema": schema.jsonValue()}


class Output:
    """The published versions under one folder, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileStore(spark, self.root)
        self._made_here: set[str] = set()

    @classmethod
    def of_job(
        cls, spark: SparkSession, job_name: str, out_dir: str | None = None
    ) -> Output:
        """Return a job's output, rooted at ``out_dir`` or at a new folder under the shared output directory."""
        return cls(spark, resolve_output_dir(spark, job_name, out_dir))

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(self._newest_first(), None)

    def read(self, table: str) -> DataFrame:
        """Read a table from the latest committed version."""
        version = self.latest()
        if version is None:
            raise LookupError(f"Nothing has been published in {self.root}")
        return version.read(table)

    @contextmanager
    def publish(self) -> Iterator[Version]:
        """Yield a new version, committing it as the latest only if the block exits without an error."""
        version_number = 1 + max(
            (int(folder[:10]) for folder in self._version_folders()), default=0
        )
        folder = f"{version_number:010d}-{uuid.uuid4().hex[:8]}"
        version = Version(self.spark, self.root, folder)
        yield version
        manifest = {"tables": version.tables, "documents": version.documents}
        self._files.write(
            f"{folder}/{_MANIFEST}", json.dumps(manifest, allow_nan=False)
        )
        self._made_here.add(folder)

    def obsolete(self, keep: int) -> list[str]:
        """List older folders that none of the latest ``keep`` versions references. They are safe to delete."""
        retained = list(islice(self._newest_first(), max(keep, 1)))
        parts = (
            folder
            for version in retained
            for table in version.tables.values()
            for folder in table["folders"]
        )
        referenced = {folder.partition("/")[0] for folder in parts}
        return [
            name
            for name in self._version_folders()
            if retained and name < retained[-1].name and name not in referenced
        ]

    def expire_own(self, keep: int) -> None:
        """Delete the ``obsolete`` folders published by this instance, leaving those of other runs untouched."""
        if len(self._made_here) > keep:
            for folder in self._made_here.intersection(self.obsolete(keep)):
                self._files.remove(folder)
                self._made_here.remove(folder)

    def _newest_first(self) -> Iterator[Version]:
        for folder in reversed(self._version_folders()):
            if self._files.exists(f"{folder}/{_MANIFEST}"):
                manifest = json.loads(self._files.read(f"{folder}/{_MANIFEST}"))
                yield Version(
                    self.spark,
                    self.root,
                    folder,
                    manifest["tables"],
                    manifest["documents"],
                )

    def _version_folders(self) -> list[str]:
        return sorted(self._files.names(_VERSION_DIR_GLOB))
