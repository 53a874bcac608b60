"""The sales store: a directory containing the product, customer and sales tables and their constraints."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import cached_property
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

from tillwright import schemas
from tillwright.operators.validation import (
    CUSTOMER_CONSTRAINTS,
    PRODUCT_CONSTRAINTS,
    SALE_CONSTRAINTS,
    Constraints,
    Rule,
)
from tillwright.operators.views import register_views
from tillwright.sources import files
from tillwright.sources.clustered import write_customers, write_products, write_sales
from tillwright.sources.tables import Table

DEFAULT_CONSTRAINTS = {
    "product_data": PRODUCT_CONSTRAINTS,
    "customer_data": CUSTOMER_CONSTRAINTS,
    "sales_data": SALE_CONSTRAINTS,
}
STORE_TABLES = tuple(DEFAULT_CONSTRAINTS)
_VIEW_TABLES = ("sales_data", "product_data")

# Sales have no primary key, so each row stores the ID of its source delivery.
STORED_SALES = schemas.build_schema(schemas.SALES, schemas.DELIVERY_ID)

# Maps each session to the path of the store that backs its temporary views.
_VIEW_STORE_PATHS: WeakKeyDictionary[SparkSession, str] = WeakKeyDictionary()

_TABLE_DEFINITIONS = {
    "product_data": (schemas.PRODUCTS, write_products),
    "customer_data": (schemas.CUSTOMERS, write_customers),
    "sales_data": (STORED_SALES, write_sales),
}


@dataclass(frozen=True)
class SalesStore:
    """A sales store rooted at ``path``, which need not exist yet."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> Table:
        """Return one of :data:`STORE_TABLES`, with a file layout optimized for its common lookups."""
        schema, layout = _TABLE_DEFINITIONS[name]
        after_rewrite = self._renew_views if name in _VIEW_TABLES else None
        path = f"{self._root}/{name}"
        layout_carries = layout is write_sales
        return Table(
            self.spark,
            path,
            schema,
            layout=layout,
            after_rewrite=after_rewrite,
            layout_carries=layout_carries,
        )

    def rejects_path(self, name: str) -> str:
        """Return the path where a table's rejected rows are stored."""
        return f"{self.path}/rejected/{name}"

    def keep_constraints(self, constraints: Mapping[str, Constraints]) -> None:
        """Persist the constraints to enforce on all later loads, unless the store already has some."""
        if not files.exists(self.spark, self._constraints_file):
            config = {
                name: asdict(table_constraints)
                for name, table_constraints in constraints.items()
            }
            files.write_text(
                self.spark, self._constraints_file, json.dumps(config, indent=2)
            )

    def constraints(self, name: str) -> Constraints:
        """Return a table's persisted constraints, or the defaults if none were saved."""
        if not files.exists(self.spark, self._constraints_file):
            return DEFAULT_CONSTRAINTS[name]
        config = json.loads(files.read_text(self.spark, self._constraints_file))[name]
        return Constraints(
            tuple(Rule(**rule) for rule in config["rules"]),
            tuple(config["unique_keys"]),
        )

    def publish_views(self, database: str | None = None) -> list[str]:
        """Register the analytic views in this session or in ``database``. They reflect all later loads and merges."""
        view_names = register_views(self.spark, *self._viewed_relations(), database)
        if database is None:
            _VIEW_STORE_PATHS[self.spark] = self._root
        elif not files.exists(self.spark, f"{self.path}/views/in-{database}"):
            files.write_text(
                self.spark, f"{self.path}/views/in-{database}", "\n".join(view_names)
            )
        return view_names

    def _renew_views(self) -> None:
        """Refresh all published views accessible to this application so that they read the current files."""
        markers = files.list_names(self.spark, f"{self.path}/views", "in-*")
        databases = filter(
            self.spark.catalog.databaseExists,
            (name.removeprefix("in-") for name in markers),
        )
        targets = [(self.spark, database) for database in databases]
        sessions = [
            session
            for session, root in list(_VIEW_STORE_PATHS.items())
            if root == self._root
        ]
        targets += [
            (session, None)
            for session in sessions
            if session.sparkContext is self.spark.sparkContext
        ]
        if targets and all(self.table(name).location() for name in _VIEW_TABLES):
            for session, database in targets:
                register_views(session, *self._viewed_relations(), database)

    def _viewed_relations(self) -> list[str]:
        return [self.table(name).relation() for name in _VIEW_TABLES]

    @cached_property
    def _root(self) -> str:
        return files.qualify_path(self.spark, self.path)

    @property
    def _constraints_file(self) -> str:
        return f"{self.path}/constraints.json"
