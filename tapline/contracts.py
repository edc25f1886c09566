"""Declared data contracts.

A contract names a dataset, its landing format, the order in which a run
processes it, its raw columns with Spark SQL types, the flat columns expected
after unnesting, and whether undeclared columns are tolerated.  Contracts come
from a catalog table with one row per dataset, stage and column:

    dataset, run_order, format, stage ('raw' | 'flat'), ordinal, column_name,
    declared_type, allow_new_columns

The catalog is metadata (a few rows per dataset), so it is read to the driver
once per run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapline.functions.tokens import type_family

FORMATS = ("csv", "ndjson")


@dataclass(frozen=True)
class Contract:
    dataset: str
    run_order: int
    format: str
    allow_new_columns: bool
    raw_columns: tuple[tuple[str, str], ...]
    flat_columns: tuple[tuple[str, str], ...] = ()

    def __post_init__(self):
        if self.format not in FORMATS:
            raise ValueError(f"unknown format {self.format!r} for {self.dataset}")

    @property
    def is_events(self) -> bool:
        """Event datasets land as NDJSON and carry a struct to unnest."""
        return self.format == "ndjson"

    @property
    def raw_names(self) -> list[str]:
        return [name for name, _ in self.raw_columns]

    @property
    def flat_names(self) -> list[str]:
        return [name for name, _ in self.flat_columns]

    @property
    def struct_columns(self) -> list[str]:
        return [n for n, t in self.raw_columns if type_family(t) == "struct"]

    @property
    def checked_columns(self) -> list[tuple[str, str]]:
        """Declared raw columns that the value audit checks (not structs)."""
        return [(n, t) for n, t in self.raw_columns if type_family(t) != "struct"]

    def raw_schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, T._parse_datatype_string(t), True)
                             for n, t in self.raw_columns])


def load_contracts(catalog: DataFrame) -> dict[str, Contract]:
    """Contracts by dataset name, in run order."""
    rows = (catalog.select("dataset", "run_order", "format", "stage", "ordinal",
                           "column_name", "declared_type", "allow_new_columns")
            .dropDuplicates()
            .orderBy("run_order", "dataset", "stage", "ordinal")
            .collect())
    by_ds: dict[str, dict] = {}
    for r in rows:
        d = by_ds.setdefault(r.dataset, {"run_order": r.run_order, "format": r.format,
                                         "allow": r.allow_new_columns, "raw": [], "flat": []})
        (d["raw"] if r.stage == "raw" else d["flat"]).append((r.column_name, r.declared_type))
    out = {}
    for name, d in sorted(by_ds.items(), key=lambda kv: (kv[1]["run_order"], kv[0])):
        out[name] = Contract(name, int(d["run_order"]), d["format"], bool(d["allow"]),
                             tuple(d["raw"]), tuple(d["flat"]))
    return out


def contract_columns_df(catalog: DataFrame, stage: str = "raw") -> DataFrame:
    """(dataset, column_name, declared_type, ordinal) of one stage, deduplicated."""
    return (catalog.where(F.col("stage") == stage)
            .select("dataset", "column_name", "declared_type", "ordinal")
            .dropDuplicates(["dataset", "column_name"]))
