"""Named, versioned feature tables stored as partitioned Parquet.

A table lives at `<root>/<name>/v<version>/`. Every write adds a folder `write=<n>` of its own,
partitioned by the table's partition key, and then publishes a new list of the partition
folders that make up the table. Readers follow the newest list: a write that broke off is never
seen, a partition left without rows is no longer on the list whoever wrote it, and no write
reads files that it replaces. One writer per table is assumed. The spec (keys, event time,
descriptions) is kept in lists of its own; column descriptions also travel in the Parquet schema
metadata.

Row identity is primary key + event time. `upsert` and `delete` rewrite only the partitions they
touch. `add_changes` writes nothing but the given rows, which then stand for earlier ones of
the same identity; once a partition has many such folders, they are merged.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsight.session import names_in, read_note, remove_own_folder, write_note

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
#: A partition with more folders of changes than this is merged.
MAX_CHANGE_FOLDERS = 8


@dataclass(frozen=True)
class TableSpec:
    name: str
    version: int
    primary_key: tuple[str, ...]
    event_time: str | None = None
    partition_key: str | None = None
    description: str = ""
    column_descriptions: dict[str, str] = field(default_factory=dict)
    # SQL expression giving a row's partition from its identity columns, when the
    # partition is a function of the identity (e.g. the month of the event time).
    # Then upserts and deletes read only the partitions of the incoming rows;
    # otherwise the old partition of every key is looked up in the table.
    partition_expr: str | None = None

    @property
    def identity(self) -> list[str]:
        return list(self.primary_key) + ([self.event_time] if self.event_time else [])


class TableNotFound(LookupError):
    """A table name and version that was never written."""


@dataclass(frozen=True)
class Part:
    """One partition of one write; `partition` is its folder's name, empty in a table without
    partitions. Rows of a part of `changes` stand for earlier ones with the same identity."""
    write: int
    partition: str
    changes: bool = False


def _partition_name(column: str, text: str | None) -> str:
    """The folder Spark gives a partition value, which comes as Spark's own text of it."""
    if not text:
        return f"{column}={NULL_PARTITION}"
    # Characters Spark escapes in folder names: controls, " # % ' * / : = ? \ DEL { [ ] ^
    special = set('"#%\'*/:=?\\{[]^') | {chr(c) for c in range(1, 32)} | {chr(127)}
    return f"{column}=" + "".join("%{:02X}".format(ord(ch)) if ch in special else ch for ch in text)


class FeatureStore:
    """Feature tables under one root folder (a shared, cluster-visible path)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    # -- layout -----------------------------------------------------------------
    def table_path(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{int(version)}"

    def staging_path(self, name: str) -> str:
        """A new folder for rows on their way into a table."""
        return f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}"

    def _newest(self, folder: str) -> int:
        return max((int(n) for n in names_in(self.spark, folder) if n.isdigit()), default=0)

    def exists(self, name: str, version: int) -> bool:
        return self._newest(f"{self.table_path(name, version)}/_specs") > 0

    def _read_spec(self, name: str, version: int) -> tuple[TableSpec, T.StructType]:
        folder = f"{self.table_path(name, version)}/_specs"
        newest = self._newest(folder)
        if not newest:
            raise TableNotFound(f"feature table {name} v{version} does not exist")
        doc = json.loads(read_note(self.spark, f"{folder}/{newest}"))
        spec = TableSpec(doc["name"], doc["version"], tuple(doc["primary_key"]), doc.get("event_time"),
                         doc.get("partition_key"), doc.get("description", ""), doc.get("column_descriptions", {}),
                         doc.get("partition_expr"))
        return spec, T.StructType.fromJson(doc["schema"])

    def _write_spec(self, spec: TableSpec, schema: T.StructType) -> None:
        doc = {"name": spec.name, "version": spec.version, "primary_key": list(spec.primary_key),
               "event_time": spec.event_time, "partition_key": spec.partition_key,
               "description": spec.description, "column_descriptions": spec.column_descriptions,
               "partition_expr": spec.partition_expr, "schema": schema.jsonValue()}
        folder = f"{self.table_path(spec.name, spec.version)}/_specs"
        write_note(self.spark, f"{folder}/{self._newest(folder) + 1}", json.dumps(doc))

    def parts(self, name: str, version: int) -> list[Part]:
        """What the newest list of the table's folders names, in the order of writing."""
        folder = f"{self.table_path(name, version)}/_lists"
        newest = self._newest(folder)
        return [Part(*p) for p in json.loads(read_note(self.spark, f"{folder}/{newest}"))] if newest else []

    def _publish(self, spec: TableSpec, parts: list[Part]) -> None:
        folder = f"{self.table_path(spec.name, spec.version)}/_lists"
        write_note(self.spark, f"{folder}/{self._newest(folder) + 1}", json.dumps([[p.write, p.partition, p.changes] for p in parts]))

    def _write(self, spec: TableSpec, df: DataFrame, changes: bool = False) -> list[Part]:
        """Write rows into a new folder, which no list names yet."""
        base = self.table_path(spec.name, spec.version)
        # Numbers are never used again, not even those of writes that broke off.
        number = 1 + max((int(n[6:]) for n in names_in(self.spark, base) if n.startswith("write=")), default=0)
        path = f"{base}/write={number}"
        if spec.partition_key:
            # A partition's rows come together first, so a task does not leave a file in every
            # partition; adaptive execution splits large partitions over several tasks.
            df = df.hint("rebalance", F.col(spec.partition_key))
        for c, text in spec.column_descriptions.items():
            if c in df.columns:
                df = df.withMetadata(c, {"comment": text})
        self._written.add(path)
        if not spec.partition_key:
            df.write.parquet(path)
            return [Part(number, "", changes)]
        df.write.partitionBy(spec.partition_key).parquet(path)
        return [Part(number, n, changes) for n in sorted(names_in(self.spark, path)) if "=" in n]

    # -- reads ------------------------------------------------------------------
    def _read(self, spec: TableSpec, schema: T.StructType, parts: list[Part]) -> DataFrame:
        base = self.table_path(spec.name, spec.version)

        def read(some: list[Part]) -> DataFrame:
            paths = [f"{base}/write={p.write}" + (f"/{p.partition}" if p.partition else "") for p in some]
            return self.spark.read.option("basePath", base).schema(with_write).parquet(*paths)

        names, with_write = schema.names, T.StructType([*schema.fields, T.StructField("write", T.IntegerType())])
        changed = {p.partition for p in parts if p.changes}
        plain = [p for p in parts if p.partition not in changed]
        found = [read(plain).select(*names)] if plain else []
        if changed:
            rows = read([p for p in parts if p.partition in changed])
            newest = F.max_by(F.struct(*[c for c in names if c not in spec.identity]), "write").alias("_row")
            found.append(rows.groupBy(*spec.identity).agg(newest).select(*spec.identity, "_row.*").select(*names))
        if not found:
            return self.spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
        return found[0] if len(found) == 1 else found[0].unionByName(found[1])

    def scan(self, name: str, version: int) -> DataFrame:
        """The table's rows under its declared schema, partition column included.
        A name or version that was never created raises TableNotFound; a created table
        without rows is empty."""
        spec, schema = self._read_spec(name, version)
        return self._read(spec, schema, self.parts(name, version))

    def spec(self, name: str, version: int) -> TableSpec:
        return self._read_spec(name, version)[0]

    # -- writes -----------------------------------------------------------------
    def create(self, spec: TableSpec, schema: T.StructType) -> None:
        """Create the table if absent (get-or-create); an existing table is kept."""
        if not self.exists(spec.name, spec.version):
            self._write_spec(spec, schema)

    def update_description(self, spec: TableSpec, column: str, text: str) -> TableSpec:
        """Change one column's description in the table's spec."""
        _, schema = self._read_spec(spec.name, spec.version)
        new = replace(spec, column_descriptions={**spec.column_descriptions, column: text})
        self._write_spec(new, schema)
        return new

    def insert(self, spec: TableSpec, df: DataFrame) -> None:
        """Append rows, creating the table if absent."""
        self.create(spec, df.schema)
        parts = self.parts(spec.name, spec.version)
        if any(p.changes for p in parts):
            raise ValueError("rows cannot be appended beside changes; use upsert")
        self._publish(spec, parts + self._write(spec, df))

    def upsert(self, spec: TableSpec, df: DataFrame, staged: bool = False) -> None:
        """Insert or replace rows by identity (primary key + event time); incoming rows
        win, and upserting the same rows again changes nothing. Only the partitions
        holding incoming rows, or the old rows they replace, are rewritten.

        The incoming rows are evaluated once: a table without rows gets them directly; for
        another they are staged first (skipped when `staged`, i.e. `df` already reads
        written files or is a few literal rows)."""
        self.create(spec, df.schema)
        if not self.parts(spec.name, spec.version):
            self._publish(spec, self._write(spec, df))
            return
        folder = None
        if not staged:
            folder = self.staging_path(spec.name)
            df.write.parquet(folder)
            df = self.spark.read.schema(df.schema).parquet(folder)
        self._rewrite(spec, df, df.select(*spec.identity))
        if folder:
            remove_own_folder(self.spark, folder)

    def delete(self, spec: TableSpec, identities: DataFrame) -> None:
        """Remove rows whose identity is among `identities`; null parts match nothing,
        and deleting again changes nothing. Partitions left empty are removed."""
        self._rewrite(spec, None, identities.select(*spec.identity).dropna())

    def add_changes(self, spec: TableSpec, df: DataFrame) -> None:
        """Upsert by writing the given rows alone; readers take the newest row of an identity.

        An identity must fix its partition (`partition_expr`, or a table without partitions),
        have no nulls, and come once in `df`."""
        if spec.partition_key and not spec.partition_expr:
            raise ValueError("changes need a partition that follows from the row's identity")
        self.create(spec, df.schema)
        parts = self.parts(spec.name, spec.version)
        parts += self._write(spec, df, changes=bool(parts))
        folders = Counter(p.partition for p in parts if p.changes)
        full = {partition for partition, n in folders.items() if n > MAX_CHANGE_FOLDERS}
        if full:
            _, schema = self._read_spec(spec.name, spec.version)
            merged = self._write(spec, self._read(spec, schema, [p for p in parts if p.partition in full]))
            parts = [p for p in parts if p.partition not in full] + merged
        self._publish(spec, parts)

    def remove_replaced(self, spec: TableSpec) -> None:
        """Delete the folders that this object wrote and the newest list no longer names. Rows
        scanned before must not be needed any more."""
        base = self.table_path(spec.name, spec.version)
        listed = {f"{base}/write={p.write}" for p in self.parts(spec.name, spec.version)}
        for path in sorted(p for p in self._written - listed if p.startswith(f"{base}/")):
            remove_own_folder(self.spark, path)
            self._written.discard(path)

    def _names(self, partitions: DataFrame) -> set[str]:
        # One value for each partition touched: bounded by the table's partition count.
        [column] = partitions.columns
        return {_partition_name(column, r[0]) for r in partitions.select(F.col(column).cast("string")).distinct().collect()}

    def _rewrite(self, spec: TableSpec, incoming: DataFrame | None, removed: DataFrame) -> None:
        _, schema = self._read_spec(spec.name, spec.version)
        parts, removed, key = self.parts(spec.name, spec.version), removed.distinct(), spec.partition_key
        touched = {""}
        if key:
            if spec.partition_expr and incoming is not None:
                # One read tells where the rows go and where old ones of their identity are.
                both = F.array(F.expr(spec.partition_expr).cast("string"), F.col(key).cast("string"))
                touched = self._names(incoming.select(F.explode(both).alias(key)))
            elif spec.partition_expr:
                touched = self._names(removed.select(F.expr(spec.partition_expr).alias(key)))
            else:
                hit = self._read(spec, schema, parts).join(removed, spec.identity, "left_semi").select(key)
                touched = self._names(hit if incoming is None else hit.unionByName(incoming.select(key)))
        old = [p for p in parts if p.partition in touched]
        if old and incoming is None:
            # Only partitions that hold a removed row are written anew.
            found = self._read(spec, schema, old).join(removed, spec.identity, "left_semi")
            touched = self._names(found.select(key)) if key else set() if found.isEmpty() else {""}
            old = [p for p in old if p.partition in touched]
        if not old and incoming is None:
            return
        merged = self._read(spec, schema, old).join(removed, spec.identity, "left_anti")
        if incoming is not None:
            merged = merged.unionByName(incoming.select(*merged.columns))
        self._publish(spec, [p for p in parts if p.partition not in touched] + self._write(spec, merged))
