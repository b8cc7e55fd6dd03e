"""A Parquet table store with staged writes and atomic commits.

Rows are staged in a new folder that is not visible to readers. Publishing commits a small versioned
manifest that lists every table's folders and each job's progress. Multiple tables and their load
progress are therefore updated atomically, and a failed or interrupted job leaves the published
state unchanged. Published files are never modified or deleted.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartledger.model import Table
from chartledger.operators.grouping import latest_per_key
from chartledger.operators.intervals import with_valid_to
from chartledger.sources.folders import Folder, ScratchFolder
from chartledger.sources.tables import create_small_df, table_path, write_with_row_count


class ConcurrentWriteError(RuntimeError):
    """Another writer has published a table that this job is trying to update."""


class UnknownTableError(LookupError):
    """The requested table does not exist in the store."""


@dataclass(frozen=True)
class Part:
    """Parquet files holding some of a table's rows; `rows` is None if they were not counted."""

    path: str
    rows: int | None
    external: bool = False


EMPTY_PART = Part("", 0)


@dataclass(frozen=True)
class MergeSpec:
    """Keep the latest row per `key` by `order`, then compute `valid_to` per `timeline` if set."""

    key: str
    order: Sequence[str]
    timeline: str | None = None

    def __call__(self, df: DataFrame) -> DataFrame:
        latest_df = latest_per_key(df, [self.key], self.order)
        return with_valid_to(latest_df, [self.timeline]) if self.timeline else latest_df


@dataclass(frozen=True)
class TableState:
    """A table's parts, plus optional metadata that applies until the table is next published.

    If `fold` is set, the parts may contain duplicate keys, which are merged on read. `before`
    holds the parts that a load started from, so the load can be rerun.
    """

    parts: Sequence[Part]
    fold: MergeSpec | None = None
    before: Sequence[Part] | None = None


class Store:
    """A snapshot of the tables under `root`, taken on open and updated on each `publish` call."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._folder = Folder(spark, root)
        self.root = self._folder.uri
        self._publishing = threading.Lock()
        self._counted: dict[Part, int] = {}
        self._state = self._newest_state()

    @property
    def version(self) -> int:
        """The manifest version, incremented on every commit."""
        return self._state["version"]

    def table_names(self) -> list[str]:
        """Return the names of all published tables."""
        return sorted(self._state["tables"])

    def table(self, name: str) -> Table:
        """Return the named table with its published schema."""
        if name not in self._state["tables"]:
            raise UnknownTableError(f"{self.root} has no table {name}")
        schema = StructType.fromDDL(self._state["tables"][name]["schema"])
        return Table(name, {field.name: field.dataType for field in schema})

    def parts(self, table: Table) -> list[Part]:
        """Return a table's published parts, oldest first."""
        return [Part(**part) for part in self._noted(table, "parts") or []]

    def settled_parts(self, table: Table) -> list[Part]:
        """Return parts that need no merge on read, staging a compacted part if necessary."""
        return (
            [self.stage(table, self.read(table))]
            if self._fold(table)
            else self.parts(table)
        )

    def parts_before(self, table: Table) -> list[Part] | None:
        """Return the parts that the table's last load started from, or None if not recorded."""
        previous_parts = self._noted(table, "before")
        return (
            None
            if previous_parts is None
            else [Part(**part) for part in previous_parts]
        )

    def progress(self, job: str, default: Any = None) -> Any:
        """Return the progress that a job last committed, or `default` if there is none."""
        return self._state["progress"].get(job, default)

    def read(self, table: Table) -> DataFrame:
        """Read a table's published rows. The result is empty if the table does not exist yet."""
        if merge_spec := self._fold(table):
            unmerged_df = self.read_parts(self.table(table.name), *self.parts(table))
            return merge_spec(unmerged_df).select(table.columns)
        return self.read_parts(table, *self.parts(table))

    def read_parts(self, table: Table, *parts: Part) -> DataFrame:
        """Read the given parts, whether published or only staged."""
        non_empty_parts = [part for part in parts if part.rows != 0]
        if not non_empty_parts:
            return create_small_df(self.spark, [], table.schema)
        paths = [
            part.path if part.external else f"{self.root}/{part.path}"
            for part in non_empty_parts
        ]
        return self.spark.read.schema(table.ddl).parquet(*paths)

    def count(self, table: Table) -> int:
        """Count published rows. Only external parts and merge-on-read tables require a scan."""
        if self._fold(table):
            return self.read(table).count()
        parts = self.parts(table)
        for part in parts:
            if part.rows is None and part not in self._counted:
                self._counted[part] = self.read_parts(table, part).count()
        return sum(self._counted.get(part, part.rows) for part in parts)

    def stage(self, table: Table, df: DataFrame) -> Part:
        """Write the table's columns from `df` to a new, unpublished part."""
        path = _generate_part_path(table)
        return Part(
            path,
            write_with_row_count(_conform_to_schema(table, df), f"{self.root}/{path}"),
        )

    def stage_split(
        self, table: Table, df: DataFrame, partition_column: str
    ) -> dict[date | str, Part]:
        """Stage one part per value of `partition_column` in a single pass.

        The column must have low cardinality and hold dates or strings without special characters.
        """
        path = _generate_part_path(table)
        output_df = _conform_to_schema(table, df).withColumn(
            "part", F.col(partition_column)
        )
        output_df.write.partitionBy("part").parquet(f"{self.root}/{path}")
        staged_df = self.spark.read.schema(output_df.schema).parquet(
            f"{self.root}/{path}"
        )
        counts = staged_df.groupBy("part").count().collect()
        return {value: Part(f"{path}/part={value}", count) for value, count in counts}

    def adopt(self, path: str) -> Part:
        """Wrap existing Parquet files as an external part, read in place and never modified."""
        return Part(Folder(self.spark, path).uri, None, external=True)

    def publish(
        self,
        replace: Mapping[Table, Part | TableState] | None = None,
        append: Mapping[Table, Part] | None = None,
        progress: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically commit table replacements, appends and job progress.

        Raises `ConcurrentWriteError` if another writer has since changed any of those tables.
        """
        with self._publishing:
            updates = dict(replace or {})
            for table, part in (append or {}).items():
                updates[table] = TableState([*self.settled_parts(table), part])
            entries = {
                table.name: _build_manifest_entry(table, new_state)
                for table, new_state in updates.items()
            }
            while not self._add_manifest(entries, progress or {}):
                latest_state = self._newest_state()
                for name in entries:
                    if latest_state["tables"].get(name) != self._state["tables"].get(
                        name
                    ):
                        raise ConcurrentWriteError(
                            f"another job has changed {name} in {self.root}"
                        )
                self._state = latest_state

    def unused_folders(self) -> list[str]:
        """List folders that no published table references, for a retention policy to remove.

        These may include data staged by running jobs or still in use by long-running readers.
        """
        entries = self._state["tables"].values()
        parts = [
            part
            for entry in entries
            for part in entry["parts"] + (entry.get("before") or [])
        ]
        referenced_paths = {part["path"].partition("/part=")[0] for part in parts}
        all_paths = self._folder.names("tables/*/*")
        return [
            f"{self.root}/{path}" for path in all_paths if path not in referenced_paths
        ]

    def _noted(self, table: Table, key: str) -> Any:
        return self._state["tables"].get(table.name, {}).get(key)

    def _fold(self, table: Table) -> MergeSpec | None:
        merge_config = self._noted(table, "fold")
        return (
            MergeSpec(**merge_config)
            if merge_config and len(self.parts(table)) > 1
            else None
        )

    def _newest_state(self) -> dict:
        manifest_path = next(
            self._folder.names("manifests/*.json", descending=True), None
        )
        if manifest_path is None:
            return {"version": 0, "tables": {}, "progress": {}}
        return json.loads(self._folder.read(manifest_path))

    def _add_manifest(
        self, tables: Mapping[str, dict], progress: Mapping[str, Any]
    ) -> bool:
        """Write the next manifest. Return False if that version already exists."""
        state = {
            "version": self.version + 1,
            "tables": {**self._state["tables"], **tables},
            "progress": {**self._state["progress"], **progress},
        }
        committed = self._folder.create(
            f"manifests/{state['version']:012d}.json", json.dumps(state)
        )
        if committed:
            self._state = state
        return committed


def create_scratch_store(
    spark: SparkSession, data_dir: str | None = None, *tables: Table
) -> Store:
    """Create a scratch store and register `tables` from `data_dir` without copying them."""
    store = Store(spark, ScratchFolder(spark, "store").uri)
    if tables:
        store.publish(
            {table: store.adopt(table_path(data_dir, table)) for table in tables}
        )
    return store


def _build_manifest_entry(table: Table, new_state: Part | TableState) -> dict:
    """Build a table's manifest entry, round-tripped through JSON to match what is read back."""
    entry = asdict(
        TableState([new_state]) if isinstance(new_state, Part) else new_state
    )
    non_empty_parts = [part for part in entry["parts"] if part["rows"] != 0]
    return json.loads(
        json.dumps({**entry, "schema": table.ddl, "parts": non_empty_parts})
    )


def _generate_part_path(table: Table) -> str:
    return f"tables/{table.name}/{uuid.uuid4().hex}"


def _conform_to_schema(table: Table, df: DataFrame) -> DataFrame:
    """Apply the table's columns and sort order. Reject type mismatches, which would break reads."""
    projected_df = df.select(table.columns)
    actual_schema = projected_df.schema.simpleString()
    expected_schema = table.schema.simpleString()
    if actual_schema != expected_schema:
        raise TypeError(
            f"{table.name} is declared as {expected_schema}, but the rows are {actual_schema}"
        )
    return (
        projected_df.sortWithinPartitions(*table.sorted_by)
        if table.sorted_by
        else projected_df
    )
