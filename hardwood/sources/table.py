"""A partitioned Parquet table that supports upserts by key."""

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit, struct, to_json

from hardwood.operators.key_set import KeySet
from hardwood.operators.reshape import conform_schema, union_batches
from hardwood.schemas import Schema
from hardwood.session import materialize_as_table, run_concurrently
from hardwood.sources.partitioned import (
    EMPTY_TEXT_FOLDER,
    PLACEHOLDER,
    PartitionedFiles,
)
from hardwood.sources.storage import Folder, partition_dir_name


class Table(PartitionedFiles):
    """A keyed table whose upserts read and rewrite only the affected partitions.

    If the key does not include all partition columns, a small ``_locations`` index maps each key
    to every partition it has ever been written to.

    Dynamic partition overwrite cannot clear a partition, so an emptied partition keeps a single
    row of nulls, marked ``_placeholder``. :meth:`read` filters it out.

    When the incoming and stored schemas differ, the incoming schema takes precedence. With
    ``merge_schema``, stored columns missing from the incoming rows are retained; without it, only
    those listed in ``lasting`` are.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str],
        partition_by: Sequence[str],
        merge_schema: bool = False,
        lasting: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, key, partition_by)
        self._merge_schema = merge_schema
        self._lasting = lasting
        self._locations = None
        if not set(partition_by) <= set(key):
            index_schema = schema.only(*key).plus("_folder string, part int")
            self._locations = PartitionedFiles(
                spark, f"{self.path}/_locations/keys", index_schema, key, ["part"]
            )

    def schema(self) -> Schema:
        """Return the latest schema version, or the declared schema if it has never evolved."""
        versions = self.root.names("_schema-*.json")
        if not versions:
            return self._declared
        return Schema(
            json.loads(self.root.read_text(versions[-1])), self._declared.required
        )

    def matching(self, keys: DataFrame) -> DataFrame:
        """Return the stored rows whose key is in ``keys``. For use by the table's writer only."""
        self.recover()
        if not self.exists():
            return self.read()
        key_set = KeySet(keys)
        return key_set.select(self._in_folders(self._locate(keys, key_set)))

    def append(self, rows: DataFrame) -> None:
        self._note_locations(rows)
        super().append(rows)

    def replace(
        self,
        rows: DataFrame,
        also_delete: DataFrame | None = None,
        stored: bool = False,
    ) -> None:
        """Upsert ``rows``, replacing all stored rows with the same keys in any partition.

        Keys in ``also_delete`` are deleted too, even if they have no replacement rows. The call is
        idempotent, and empty input is a no-op. Set ``stored`` if ``rows`` is already materialized
        and cheap to read twice.
        """
        incoming_types = dict(rows.dtypes)
        missing = sorted({*self.key, *self.partition_by} - set(incoming_types))
        if missing:
            raise ValueError(f"Rows for {self.path} lack the columns {missing}")
        self.recover()
        old_types = self.schema().types
        retained_cols = (
            name for name in old_types if self._merge_schema or name in self._lasting
        )
        schema = Schema(
            {name: old_types[name] for name in retained_cols} | incoming_types
        )
        replaces_partitions = (
            set(self.key) == set(self.partition_by) and also_delete is None
        )
        if not self.exists():
            self._create(rows, schema, stored)
        elif replaces_partitions and schema.types == old_types:
            self._write(rows, "overwrite")
        else:
            self._rewrite(
                partial(self._stage, conform_schema(rows, schema), also_delete), schema
            )

    def _create(self, rows: DataFrame, schema: Schema, stored: bool) -> None:
        index_steps = [lambda: self._note_locations(rows)] if stored else []
        run_concurrently(
            self.spark, lambda: self._write(rows, "overwrite"), *index_steps
        )
        self._record(schema)
        if self.exists():
            self._complete_locations(all_noted=stored)

    def _stage(
        self, rows: DataFrame, also_delete: DataFrame | None, staging_dir: Folder
    ) -> bool:
        """Stage the new contents of the affected partitions, and return whether there are any."""
        schema = Schema(dict(rows.dtypes))
        old_types = self.schema().types
        incoming = materialize_as_table(rows, f"{staging_dir.path}/incoming")
        target_partitions = self._folders_of(incoming)
        stale_partitions = set()
        if not target_partitions and also_delete is None:
            return False
        key_sources = [incoming] if also_delete is None else [incoming, also_delete]
        keys = union_batches(*(df.select(self.key) for df in key_sources))
        key_set = KeySet(keys)
        if also_delete is not None or self._locations:
            if candidates := self._locate(keys, key_set) - target_partitions:
                stale_partitions = self._folders_of(
                    key_set.select(self._in_folders(candidates))
                )
        if not target_partitions and not stale_partitions:
            return False

        # A column type change makes existing files unreadable, so it requires a full rewrite.
        type_changed = any(
            old_types.get(name, dtype) != dtype for name, dtype in schema.types.items()
        )
        existing = (
            self.read()
            if type_changed
            else self._in_folders(target_partitions | stale_partitions)
        )
        retained = key_set.exclude(conform_schema(existing, schema))
        if stale_partitions and (
            empty_partitions := stale_partitions - self._folders_of(retained)
        ):
            retained = union_batches(
                retained, self._placeholders(empty_partitions, schema)
            )
        run_concurrently(
            self.spark,
            lambda: materialize_as_table(retained, f"{staging_dir.path}/kept"),
            lambda: self._note_locations(incoming),
        )
        return True

    def _locate(self, keys: DataFrame, key_set: KeySet) -> set[str]:
        """Return the partitions that may contain any of the keys."""
        if self._locations is None:
            return self._folders_of(keys)
        self._locations.compact(
            self._locations.crowded(["part=0"]), lambda df: df.distinct()
        )
        self._complete_locations()
        partitions = key_set.select(self._locations.read()).select("_folder").distinct()
        return {spec for (spec,) in partitions.collect()}

    def _note_locations(self, rows: DataFrame) -> None:
        """Add the rows' keys to the location index. Entries for unwritten rows are harmless."""
        if self._locations:
            locations = rows.select(
                *self.key, *set(self.partition_by) - set(self.key)
            ).distinct()
            entries = locations.withColumns(
                {"_folder": self._folder_label(), "part": lit(0)}
            )
            self._locations.append(entries)

    def _complete_locations(self, all_noted: bool = False) -> None:
        """Backfill the location index to cover all stored rows. Runs at most once per table."""
        if self._locations and not self._locations.root.contains("_complete"):
            if not all_noted:
                self._note_locations(self.read())
            self._locations.root.create_text("_complete")

    def _record(self, schema: Schema) -> None:
        if schema.types != self.schema().types and self.exists():
            version = len(self.root.names("_schema-*.json")) + 1
            self.root.create_text(
                f"_schema-{version:06d}.json", json.dumps(schema.types)
            )

    def _folder_label(self) -> Column:
        return to_json(struct(*self.partition_by))

    def _folders_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partitions of ``rows`` as JSON partition specs.

        Safe to collect: the partition count is bounded by the date range, not the data volume.
        """
        partitions = (
            rows.select(self.partition_by).distinct().select(self._folder_label())
        )
        return {spec for (spec,) in partitions.collect()}

    def _in_folders(self, partition_specs: set[str]) -> DataFrame:
        def get_dir_name(spec: dict, name: str) -> str:
            value = spec.get(name)
            return partition_dir_name(
                self.spark, name, EMPTY_TEXT_FOLDER if value == "" else value
            )

        return self.read(
            "/".join(get_dir_name(spec, name) for name in self.partition_by)
            for spec in map(json.loads, partition_specs)
        )

    def _placeholders(self, partition_specs: set[str], schema: Schema) -> DataFrame:
        array_type = f"array<struct<{schema.only(*self.partition_by).ddl}>>"
        partitions = from_json(lit(f"[{','.join(partition_specs)}]"), array_type)
        is_placeholder = lit(True).alias(PLACEHOLDER)
        return self.spark.range(1, numPartitions=1).select(
            inline(partitions), is_placeholder
        )
