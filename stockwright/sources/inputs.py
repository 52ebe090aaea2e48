"""Discover the extracts and lists in an input directory, and load them as typed DataFrames."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct

from stockwright import layouts
from stockwright.algorithms.lookups import lookup_join
from stockwright.errors import MissingColumnsError, MissingExtractsError
from stockwright.functions.optional import (
    ABSENT_COLUMNS,
    CATALOG_ITEM_NAME,
    OWN_COLUMNS,
    select_existing,
    with_null_columns,
)
from stockwright.layouts import Extract
from stockwright.operators.normalize import (
    nullify_missing_markers,
    map_headers,
    normalize,
    resolve_headers,
    role_names,
    standard_names,
)
from stockwright.session import run_concurrently
from stockwright.settings import DEFAULT_CELL_RULES, CellRules
from stockwright.sources.scans import Naming, scan_csv, scan_parquet, scan_workbooks
from stockwright.storage.files import list_directory

_logger = logging.getLogger(__name__)


class PathWithLists(str):
    """An extracts directory path that also carries ``lists``, the purchasing lists directory.

    Every query and job accepts it in place of a plain path.
    """

    lists: str

    def __new__(cls, path: str, lists: str) -> PathWithLists:
        self = super().__new__(cls, path)
        self.lists = lists
        return self


def _resolve_column_names(extract: Extract, headers: list[str]) -> list[str]:
    names = standard_names(headers, extract)
    if missing := [
        field.header for field in extract.required if field.name not in names
    ]:
        raise MissingColumnsError(extract.kind, missing)
    return names


def _pack_custom_columns(
    df: DataFrame, known_columns: Sequence[str], rules: CellRules
) -> DataFrame:
    """Keep ``known_columns``, and pack any other columns into the ``OWN_COLUMNS`` array."""
    names = [
        name if name in known_columns else f"_own_{i}"
        for i, name in enumerate(df.columns)
    ]
    custom = {
        name: header
        for name, header in zip(names, df.columns)
        if name not in known_columns
    }
    if not custom:
        return df
    rows = df.toDF(*names)
    rows = nullify_missing_markers(
        rows.withColumns({n: col(n).cast("string") for n in custom}), rules, custom
    )
    pairs = [
        struct(lit(custom[name]).alias("header"), col(name).alias("cell"))
        for name in custom
    ]
    passthrough = {
        header: col(name)
        for name, header in custom.items()
        if header == CATALOG_ITEM_NAME
    }
    return rows.withColumns({OWN_COLUMNS: array(*pairs), **passthrough}).drop(*custom)


def landed_before(cutoff_date: date) -> Column:
    """Return a predicate for rows loaded before the start of ``cutoff_date``."""
    return col("loaded_at") < lit(cutoff_date).cast("timestamp_ntz")


@dataclass(frozen=True)
class PlanInputs:
    """The typed input tables of a plan.

    Attributes:
        requisitions: The requisition items to plan, all with a non-null material.
        supplier_items: The supplier-item list, or None if it was not supplied.
        items: The catalog's item list, or None if it was not supplied.
        check_units: Whether a unit conversion table exists, which enables the unit check.
    """

    requisitions: DataFrame
    reservations: DataFrame
    stock: DataFrame
    orders: DataFrame
    master: DataFrame
    supplier_items: DataFrame | None = None
    items: DataFrame | None = None
    check_units: bool = False

    @property
    def lists(self) -> dict[str, DataFrame | None]:
        """The optional purchasing lists, keyed by kind."""
        return {
            layouts.SUPPLIER_ITEM_LIST: self.supplier_items,
            layouts.ITEM_LIST: self.items,
        }

    @property
    def tables(self) -> dict[str, DataFrame]:
        """The supplied tables, keyed by attribute name."""
        return {
            name: df for name, df in vars(self).items() if isinstance(df, DataFrame)
        }

    def as_of(self, cutoff_date: date) -> PlanInputs:
        """Return the inputs as of ``cutoff_date``. Tables without ``loaded_at`` are unfiltered."""
        filtered = {
            name: df.filter(landed_before(cutoff_date))
            for name, df in self.tables.items()
            if "loaded_at" in df.columns
        }
        return replace(self, **filtered)

    def for_materials(self, materials: DataFrame) -> PlanInputs:
        """Return the inputs filtered to the given distinct materials."""
        filtered = {
            name: lookup_join(df, materials, "material", "semi")
            for name, df in self.tables.items()
        }
        return replace(self, **filtered)


class InputFolder:
    """A directory with entries named ``<table>.parquet``, ``<table>.csv`` or ``<table>.xlsx``.

    Each entry is a file or a directory of files. An ERP extract is named after its table or its
    kind: ``warehouse_stock.parquet`` or ``stock.xlsx``. Tables are loaded lazily.

    The individual tables have a fixed schema, with nulls for missing optional columns.
    ``PlanInputs`` omits such columns, because the plan treats missing and null columns differently.

    Args:
        lists_path: A second directory to search, for lists stored separately from the extracts.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: CellRules = DEFAULT_CELL_RULES,
        lists_path: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = str(path)
        lists_path = lists_path or (
            path.lists if isinstance(path, PathWithLists) else None
        )
        self.rules = rules
        self._entries = {
            name: f"{folder}/{name}"
            for folder in filter(None, [lists_path, self.path])
            for name in list_directory(spark, folder)
        }

    def _find(self, *names: str) -> str | None:
        candidates = [
            f"{name}.{suffix}"
            for name in names
            for suffix in ("parquet", "csv", "xlsx")
        ]
        return next((entry for entry in candidates if entry in self._entries), None)

    def scan(self, *names: str, naming: Naming = list) -> DataFrame:
        """Read the first of ``names`` that exists. ``naming`` maps file headers to column names."""
        entry = self._find(*names)
        if entry is None:
            raise MissingExtractsError(self.path, names[-1:])
        path = self._entries[entry]
        if entry.endswith(".csv"):
            return scan_csv(self.spark, path, self.rules.line_breaks_in_cells, naming)
        if entry.endswith(".xlsx"):
            return scan_workbooks(self.spark, path, naming)
        return scan_parquet(self.spark, path)

    def raw(self, extract: Extract, fill_absent: bool = True) -> DataFrame:
        """Read an ERP extract with standard column names and raw values.

        If ``fill_absent`` is false, requisitions also record their missing and custom columns.
        """
        df = self.scan(
            extract.table, extract.kind, naming=partial(_resolve_column_names, extract)
        )
        renamed = map_headers(df, extract)
        known_columns = ["row_seq", *extract.names, "loaded_at"]
        if fill_absent:
            renamed = with_null_columns(
                renamed, [f.name for f in extract.fields if not f.required]
            )
        elif extract is layouts.REQUISITIONS:
            return _pack_custom_columns(
                renamed, [*known_columns, ABSENT_COLUMNS], self.rules
            )
        return select_existing(renamed, *known_columns)

    def typed(self, extract: Extract, fill_absent: bool = True) -> DataFrame:
        """Read an ERP extract with typed columns. Requisitions without a material are dropped."""
        require_material = extract is layouts.REQUISITIONS
        return normalize(
            self.raw(extract, fill_absent), extract, self.rules, require_material
        )

    def text(self, name: str) -> DataFrame:
        """Read a list as string columns, with missing values as null."""
        if name not in layouts.LIST_ROLES:
            return nullify_missing_markers(
                self.scan(name).drop(ABSENT_COLUMNS), self.rules
            )
        df = self.scan(name, naming=partial(role_names, kind=name)).drop(ABSENT_COLUMNS)
        return nullify_missing_markers(resolve_headers(df, name), self.rules)

    @cached_property
    def requisitions(self) -> DataFrame:
        """The requisition items that have a material."""
        return self.typed(layouts.REQUISITIONS)

    @cached_property
    def reservations(self) -> DataFrame:
        """The reservation items, which represent confirmed demand."""
        return self.typed(layouts.RESERVATIONS)

    @cached_property
    def stock(self) -> DataFrame:
        """The stock by plant, storage location and material."""
        return self.typed(layouts.STOCK)

    @cached_property
    def orders(self) -> DataFrame:
        """The undelivered purchase order lines."""
        return self.typed(layouts.ORDERS)

    @cached_property
    def master(self) -> DataFrame:
        """The material master, including duplicate materials."""
        return self.typed(layouts.MATERIALS)

    @cached_property
    def supplier_items(self) -> DataFrame:
        """The suppliers and purchasing terms for each material."""
        return self.text(layouts.SUPPLIER_ITEM_LIST)

    @cached_property
    def items(self) -> DataFrame:
        """The catalog's commodity for each material."""
        return self.text(layouts.ITEM_LIST)

    @cached_property
    def suppliers(self) -> DataFrame:
        """The approved suppliers and their owners."""
        return self.text("supplier_list")

    @cached_property
    def commodity_groups(self) -> DataFrame:
        """The commodity hierarchy, with the buyer group of each commodity."""
        return self.text("commodity_groups")

    def erp_inputs(self, fill_absent: bool = False) -> PlanInputs:
        """Load only the five required extracts, in their fixed schema if ``fill_absent`` is true.

        Raises:
            MissingExtractsError: One or more extracts are missing. The error lists all of them.
        """
        return PlanInputs(*self._open_for_plan(layouts.ERP_EXTRACTS, fill_absent))

    def plan_inputs(self, requisitions: DataFrame | None = None) -> PlanInputs:
        """Load the required extracts and the optional lists, and warn about any missing list.

        If given, ``requisitions`` must already be typed and overrides the directory's extract.
        """
        overrides = [] if requisitions is None else [requisitions]
        tables = self._open_for_plan(
            [*layouts.ERP_EXTRACTS[len(overrides) :], *layouts.LIST_ROLES]
        )
        check_units = self._find(layouts.UNIT_CONVERSION) is not None
        return PlanInputs(*overrides, *tables, check_units=check_units)

    def optional_list(self, kind: str) -> DataFrame | None:
        """Read a purchasing list, or log a warning and return None if it was not supplied."""
        if self._find(kind):
            return self.text(kind)
        _logger.warning("No %s found for %s.", kind, self.path)
        return None

    def _open_for_plan(
        self, sources: Sequence[Extract | str], fill_absent: bool = False
    ) -> list[DataFrame | None]:
        extracts = [source for source in sources if isinstance(source, Extract)]
        missing = [e.kind for e in extracts if not self._find(e.table, e.kind)]
        if missing:
            raise MissingExtractsError(self.path, missing)

        def load_source(source: Extract | str) -> DataFrame | None:
            if isinstance(source, Extract):
                return self.typed(source, fill_absent)
            return self.optional_list(source)

        return run_concurrently(self.spark, load_source, sources)
