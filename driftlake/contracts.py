"""Entity contracts: the fixed, typed column set of each event entity.

A contract lists an entity's known columns in order, with the Spark type each
is coerced to, an optional character limit and the key column. Contracts are
configuration: a handful of rows per entity, read once on the driver to build
column expressions. Fields an event carries beyond its contract are rescued
into a JSON column instead of being dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

# System columns appended to every bronze table, in order.
SYSTEM_COLUMNS = (("_rescued_data", "variant"), ("_ingested_at", "timestamp_ntz"),
                  ("_schema_version", "int"))


@dataclass(frozen=True)
class ContractColumn:
    name: str
    spark_type: str
    max_length: int | None
    is_key: bool


@dataclass(frozen=True)
class EntitySpec:
    """One entity's contract: its name and ordered columns."""

    name: str
    columns: tuple[ContractColumn, ...]

    @property
    def key(self) -> str:
        keys = [c.name for c in self.columns if c.is_key]
        return keys[0] if keys else self.columns[0].name

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def table(self) -> str:
        return f"bronze.{self.name}"


def load_contracts(contracts: DataFrame) -> dict[str, EntitySpec]:
    """Read an ``entity_contracts`` table into specs, keyed by entity name.

    Repeated (entity, column_name) rows are copies and count once.
    """
    rows = (contracts.dropDuplicates(["entity", "column_name"])
            .orderBy("entity", "ordinal", "column_name").collect())
    specs: dict[str, list[ContractColumn]] = {}
    for r in rows:
        specs.setdefault(r["entity"], []).append(ContractColumn(
            r["column_name"], r["spark_type"], r["max_length"], bool(r["is_key"])))
    return {name: EntitySpec(name, tuple(cols)) for name, cols in sorted(specs.items())}


def entity_names(specs: dict[str, EntitySpec]) -> list[str]:
    return sorted(specs)


def entities_frame(spark, specs: dict[str, EntitySpec]) -> DataFrame:
    """The contract entities as a one-column DataFrame."""
    return spark.createDataFrame([(n,) for n in entity_names(specs)], "entity string")


def bronze_columns(spec: EntitySpec) -> list[tuple[str, str]]:
    """(name, Spark type) of a bronze table's columns, in order."""
    return [(c.name, c.spark_type) for c in spec.columns] + list(SYSTEM_COLUMNS)
