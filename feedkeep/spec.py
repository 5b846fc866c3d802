"""Declarative dataset specs: what a feed looks like and how it is loaded.

A :class:`DatasetSpec` bundles the input schema (fields bind by position),
renames, the event-time column and how it parses, the rules a row must pass,
the key, the published columns, the partition column and the write mode.
Operators read these fields; none of them knows about a particular feed.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DecimalType, IntegerType, StringType, StructField, StructType,
)

LINEAGE = ("_ingestion_timestamp_utc", "_source_file")
SOURCE_LINEAGE = ("ingestion_timestamp", "source_path", "source_bucket", "source_file_name")
# The reason written on every rejected row, as the original job wrote it.
DEFAULT_REJECTION_REASON = "Null key or invalid timestamp"


@dataclass(frozen=True)
class EventTime:
    """How a feed's event time is parsed and which date partitions it."""

    name: str                  # parsed timestamp column
    source: str                # text column it is parsed from
    style: str                 # "strict" (exact yyyy-MM-ddTHH:mm:ss) or "loose" (ISO cast)
    raw_as: str | None = None  # keep the raw text under this name (quarantine)
    date_name: str | None = None
    date_from: str = "time"    # "time": date of the parsed instant; "text": date as written


@dataclass(frozen=True)
class DatasetSpec:
    name: str
    schema: StructType                      # CSV input, typed as the reader types it
    keys: tuple[str, ...]
    required: tuple[str, ...]               # names after renames
    output: tuple[str, ...]                 # published columns, lineage last
    reject_columns: tuple[str, ...]         # quarantine columns before the reason
    partition_by: tuple[str, ...] = ()
    renames: tuple[tuple[str, str], ...] = ()
    drops: tuple[str, ...] = ()
    event_time: EventTime | None = None
    flags: tuple[str, ...] = ()             # text columns decoded to booleans
    optional: StructType = field(default_factory=StructType)  # columns a newer file may add
    mode: str = "merge"                     # merge | append | overwrite

    @property
    def text_schema(self) -> StructType:
        """The input fields, all as text, in input order."""
        return StructType([StructField(f.name, StringType(), True) for f in self.schema])

    @property
    def database(self) -> str:
        return f"{self.name}db"

    @property
    def table_name(self) -> str:
        return f"{self.database}.{self.name}"

    @property
    def rule_names(self) -> tuple[str, ...]:
        names = list(self.required)
        if self.event_time and self.event_time.name not in names:
            names.append(self.event_time.name)
        return tuple(names)

    def with_mode(self, mode: str) -> "DatasetSpec":
        from dataclasses import replace
        if mode not in ("merge", "append", "overwrite"):
            raise ValueError(f"unknown write mode {mode!r}")
        return replace(self, mode=mode)

    def with_source_columns(self) -> "DatasetSpec":
        """The spec with the load time and the parts of the source path as its lineage columns."""
        from dataclasses import replace
        data = tuple(c for c in self.output if c not in LINEAGE)
        return replace(self, output=data + SOURCE_LINEAGE)

    def with_optional_columns(self) -> "DatasetSpec":
        """The spec with its optional trailing columns bound and published."""
        from dataclasses import replace
        if not self.optional.fields:
            return self
        extra = tuple(f.name for f in self.optional)
        schema = StructType(list(self.schema.fields) + list(self.optional.fields))
        return replace(self, schema=schema, optional=StructType(),
                       output=self.output + extra,
                       reject_columns=self.reject_columns[:-1] + extra + self.reject_columns[-1:])


def _fields(*pairs) -> StructType:
    return StructType([StructField(n, t, True) for n, t in pairs])


_S = StringType()

ORDERS = DatasetSpec(
    name="orders",
    schema=_fields(("order_num", _S), ("order_id", _S), ("user_id", _S),
                   ("order_timestamp_str", _S), ("total_amount", DecimalType(10, 2)),
                   ("date_str", _S)),
    keys=("order_id",),
    required=("order_id", "user_id"),
    output=("order_num", "order_id", "user_id", "total_amount", "order_timestamp",
            "order_date") + LINEAGE,
    reject_columns=("order_num", "order_id", "user_id", "total_amount",
                    "order_timestamp_str", "order_timestamp", "order_date", "_source_file"),
    partition_by=("order_date",),
    drops=("date_str",),
    event_time=EventTime("order_timestamp", "order_timestamp_str", "strict",
                         raw_as="order_timestamp_str", date_name="order_date",
                         date_from="time"),
    optional=_fields(("promo_code", _S)),
)

ORDER_ITEMS = DatasetSpec(
    name="order_items",
    schema=_fields(("id", _S), ("order_id", _S), ("user_id", _S), ("product_id", _S),
                   ("add_to_cart_order", IntegerType()), ("reordered", _S),
                   ("order_timestamp", _S), ("days_since_prior_order", _S)),
    keys=("order_item_id",),
    required=("order_item_id", "order_id"),
    output=("order_item_id", "order_id", "user_id", "product_id", "add_to_cart_order",
            "reordered", "order_timestamp", "order_date", "days_since_prior_order") + LINEAGE,
    reject_columns=("order_item_id", "order_id", "user_id", "product_id",
                    "add_to_cart_order", "reordered", "order_timestamp_raw",
                    "order_timestamp", "order_date", "days_since_prior_order", "_source_file"),
    partition_by=("order_date",),
    renames=(("id", "order_item_id"),),
    event_time=EventTime("order_timestamp", "order_timestamp", "loose",
                         raw_as="order_timestamp_raw", date_name="order_date",
                         date_from="text"),
    flags=("reordered",),
)

PRODUCTS = DatasetSpec(
    name="products",
    schema=_fields(("product_id", _S), ("department_id", _S), ("department", _S),
                   ("product_name", _S)),
    keys=("product_id",),
    required=("product_id",),
    output=("product_id", "department_id", "department", "product_name") + LINEAGE,
    reject_columns=("product_id", "department_id", "department", "product_name",
                    "_source_file"),
)

SPECS = {s.name: s for s in (ORDERS, ORDER_ITEMS, PRODUCTS)}


def spec_for(name: str) -> DatasetSpec:
    """The bundled spec of a dataset; unknown names raise ``ValueError``."""
    try:
        return SPECS[name]
    except KeyError:
        raise ValueError(f"unknown dataset {name!r}; expected one of {sorted(SPECS)}") from None
