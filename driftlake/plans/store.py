"""Tables of the lake, made visible batch by batch.

Every table is a folder of Parquet files partitioned by ``_batch_id``. Writing a
partition shows nothing yet: a job writes its partitions of all tables and then
commits them together, in one record that names the tables. Readers look at
committed partitions alone, so they see all of a batch or nothing of it, also when a
job breaks off between two tables.

Jobs that change stored rows don't touch old partitions either. They write the new
rows under an id of their own, which is negative, and their commit names the
partitions that these rows replace. This assumes one writer per root.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from driftlake.contracts import EntitySpec, bronze_columns

RECORD = "file_name string, landed_at timestamp_ntz, line_no int, entity string"
#: Columns of the tables that every job shares; bronze tables follow their contracts.
TABLES = {
    "registry": "entity string, fingerprint string, columns array<string>, version int, records bigint, changed_at timestamp_ntz",
    "history": f"{RECORD}, fingerprint string, field_names string, version int, changed boolean, is_first boolean, "
               "added string, dropped string, columns array<string>, record_key string, status string",
    "loads": f"{RECORD}, record_key string",
    "quarantine": f"{RECORD}, reason string, body string, version int",
    "accounting": "entity string, records bigint, loaded bigint, duplicates bigint, rejected bigint",
}
COMMIT = "tables array<string>, replaced map<string, array<bigint>>, after bigint, _batch_id bigint"
#: Rescued fields that a migration turns into columns of their own, per bronze table.
PROMOTED = {
    "orders": {"loyalty_tier": "string", "original_timestamp": "timestamp_ntz"},
    "items": {"item_price": "decimal(20,6)", "burst_flag": "boolean"},
}


class LakeStore:
    """The tables under one output root. ``on_write(path)`` runs after each table write."""

    def __init__(self, spark: SparkSession, root: str, on_write=None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.on_write = on_write
        self.written: set[str] = set()

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def bronze_path(self, entity: str) -> str:
        return f"{self.root}/bronze/{entity}"

    def batches(self, path: str) -> list[int]:
        """Ids of all partitions of a table, committed or not, from their names."""
        jvm = self.spark.sparkContext._jvm
        partitions = jvm.org.apache.hadoop.fs.Path(path + "/_batch_id=*")
        fs = partitions.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [int(p.getPath().getName().partition("=")[2]) for p in fs.globStatus(partitions) or []]

    def commits(self, as_of: int | None = None) -> list[Row]:
        """One row per committed batch, optionally only those that stood when batch ``as_of`` had committed."""
        if not self.batches(self.path("commits")):
            return []
        rows = self.spark.read.schema(COMMIT).parquet(self.path("commits"))
        return (rows if as_of is None else rows.where(F.col("after") <= as_of)).collect()

    def live(self, path: str, as_of: int | None = None) -> list[int]:
        """Ids of the partitions of a table that readers see."""
        table, commits = path.removeprefix(self.root + "/"), self.commits(as_of)
        replaced = {old for c in commits for old in (c.replaced or {}).get(table, [])}
        return sorted({c["_batch_id"] for c in commits if table in c.tables} - replaced)

    def read(self, path: str, before: int | None = None, among: list[int] | None = None, as_of: int | None = None,
             schema: str | None = None) -> DataFrame | None:
        """Committed rows of a table, optionally only of batches below ``before``.

        ``among`` names batches to read whether committed or not, for the job that is
        writing them. None when there is no such batch.
        """
        wanted = ([b for b in self.batches(path) if b in among] if among is not None
                  else [b for b in self.live(path, as_of) if before is None or b < before])
        if not wanted:
            return None
        reader = self.spark.read.option("basePath", path)
        if schema is not None:
            reader = reader.schema(f"{schema}, _batch_id bigint")
        return reader.parquet(*[f"{path}/_batch_id={b}" for b in wanted])

    def table(self, name: str, as_of: int | None = None) -> DataFrame:
        """Committed rows of one of ``TABLES``, with no rows where nothing is stored."""
        rows = self.read(self.path(name), as_of=as_of)
        return self.spark.createDataFrame([], TABLES[name]) if rows is None else rows.drop("_batch_id")

    def write(self, df: DataFrame, path: str, gather: bool = True) -> None:
        """Overwrite the batch partitions present in ``df`` (column _batch_id).

        Rows are gathered by batch first, so that a batch has few files; adaptive
        execution divides a large batch among several tasks. Without ``gather`` every
        task writes its own rows as they are.
        """
        ((df.hint("rebalance", "_batch_id") if gather else df).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_batch_id").parquet(path))
        self.written.add(path)
        if self.on_write is not None:
            self.on_write(path)

    def commit(self, batch_ids: list[int], replaced: dict[str, list[int]] | None = None) -> None:
        """Show readers what this store has written for the batches, in all tables at once.

        ``replaced`` names, per table, partitions that readers no longer see.
        """
        found = {path.removeprefix(self.root + "/"): set(self.batches(path)) for path in self.written}
        last = max([c["after"] for c in self.commits()], default=-1)
        rows = [([t for t, ids in sorted(found.items()) if b in ids], replaced or {}, b if b >= 0 else last, b) for b in batch_ids]
        self.write(self.spark.createDataFrame(rows, COMMIT), self.path("commits"))

    def new_revision(self) -> int:
        """An id for a job that changes stored rows; no broken attempt has used it."""
        return -int(time.time() * 1_000_000)

    def registry_before(self, batch_id: int) -> DataFrame | None:
        """Per entity, the registry row of its latest batch below ``batch_id``."""
        reg = self.read(self.path("registry"), before=batch_id)
        if reg is None:
            return None
        latest = reg.groupBy("entity").agg(F.max("_batch_id").alias("_batch_id"))
        return reg.join(latest, ["entity", "_batch_id"]).drop("_batch_id")

    def registry(self) -> DataFrame:
        """Latest registry row of each entity."""
        found = self.registry_before(2 ** 62)
        return self.spark.createDataFrame([], TABLES["registry"]) if found is None else found

    def is_migrated(self) -> bool:
        """Whether rescued fields have become columns of the bronze tables."""
        return bool(self.live(self.path("promotions")))

    def bronze(self, entity: str, spec: EntitySpec | None = None, as_of: int | None = None,
               keep_batch: bool = False) -> DataFrame | None:
        """Committed rows of an entity's bronze table.

        With the entity's ``spec`` there is always a table, with no rows where nothing is
        stored. Columns of ``PROMOTED`` follow the others once a migration has made them.
        ``keep_batch`` adds the ``_batch_id`` that loaded each row.
        """
        schema = None
        if spec is not None:
            columns = bronze_columns(spec)
            if self.is_migrated():
                columns += PROMOTED.get(entity, {}).items()
            schema = ", ".join(f"`{n}` {t}" for n, t in columns)
        rows = self.read(self.bronze_path(entity), as_of=as_of, schema=schema)
        if rows is None:
            return None if schema is None else self.spark.createDataFrame([], schema + (", _batch_id bigint" if keep_batch else ""))
        return rows if keep_batch else rows.drop("_batch_id")
