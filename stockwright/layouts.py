"""Declarative schemas for the ERP extracts and purchasing lists."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum, auto


class CellType(Enum):
    """How a column's raw strings are parsed and how invalid values are handled."""

    TEXT = auto()
    DATE = auto()
    NUMBER = auto()
    NUMBER_OR_ZERO = auto()
    STOCK_OR_ZERO = auto()
    NUMBER_KEPT_AS_TEXT = auto()


@dataclass(frozen=True)
class Field:
    """An extract column, mapping its ERP header to a standard name."""

    header: str
    name: str
    cell: CellType = CellType.TEXT
    required: bool = False


@dataclass(frozen=True)
class Extract:
    """Schema of an ERP report, delivered as a file named ``kind`` or landed as ``table``."""

    kind: str
    table: str
    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        """The standard column names, in report order."""
        return [field.name for field in self.fields]

    @property
    def headers(self) -> list[str]:
        """The ERP headers, in report order."""
        return [field.header for field in self.fields]

    @property
    def required(self) -> list[Field]:
        """The fields required to build the plan."""
        return [field for field in self.fields if field.required]


# Schemas of the five ERP reports, with headers as exported by the ERP.
REQUISITIONS = Extract(
    "requisitions",
    "requisitions",
    (
        Field("Purchase Requisition", "req_number"),
        Field("Item", "req_item"),
        Field("Material", "material", required=True),
        Field("Short Text", "description"),
        Field("Quantity", "requested_qty", CellType.NUMBER, required=True),
        Field("Unit of Measure", "uom_erp"),
        Field("Valuation Price", "valuation_price", CellType.NUMBER),
        Field("Total Value", "total_value", CellType.NUMBER),
        Field("Delivery Date", "delivery_date", CellType.DATE),
        Field("Requisition Date", "request_date", CellType.DATE),
        Field("Plant", "plant"),
        Field("Storage Location", "storage_location"),
        Field("Account Category", "account_category"),
        Field("Document Type", "doc_type"),
        Field("Item Category", "item_category"),
        Field("Outline Agreement", "contract_ref"),
        Field("MRP Controller", "mrp_planner"),
        Field("Purchasing Group", "buyer_group"),
        Field("Vendor Name", "vendor_name"),
        Field("Currency", "currency"),
    ),
)

RESERVATIONS = Extract(
    "reservations",
    "reservations",
    (
        Field("Plant", "plant"),
        Field("Reservation", "reservation_number", required=True),
        Field("Reservation Item", "reservation_item"),
        Field("Requirement Date", "requirement_date", CellType.DATE, required=True),
        Field("Material", "material", required=True),
        Field("Required Quantity", "required_qty", CellType.NUMBER, required=True),
        Field("Withdrawal Quantity", "withdrawal_qty", CellType.NUMBER),
        Field("Base Unit of Measure", "uom"),
        Field("Account Category", "account_category"),
        Field("Cost Center", "cost_center", required=True),
        Field("Movement Type", "movement_type"),
    ),
)

STOCK = Extract(
    "stock",
    "warehouse_stock",
    (
        Field("Plant", "plant"),
        Field("Material", "material", required=True),
        Field("Material Description", "description"),
        Field("Storage Location", "storage_location"),
        Field("Unrestricted Stock", "unrestricted_stock", CellType.STOCK_OR_ZERO),
    ),
)

ORDERS = Extract(
    "orders",
    "open_orders",
    (
        Field("Material", "material", required=True),
        Field("Purchasing Document", "po_number"),
        Field("Order Value", "order_value", CellType.NUMBER_KEPT_AS_TEXT),
        Field("Open Quantity", "open_qty", CellType.NUMBER_OR_ZERO, required=True),
        Field("Delivery Date", "delivery_date", CellType.DATE, required=True),
    ),
)

MATERIALS = Extract(
    "materials",
    "material_master",
    (
        Field("Material", "material", required=True),
        Field("Material Description", "description"),
        Field("Material Type", "material_type"),
        Field("MRP Type", "mrp_type"),
        Field("MRP Controller", "mrp_planner"),
        Field("Lead Time", "lead_time", CellType.NUMBER_OR_ZERO),
        Field("Reorder Point", "reorder_point", CellType.NUMBER_KEPT_AS_TEXT),
        Field("Safety Stock", "safety_stock", CellType.NUMBER_OR_ZERO),
        Field("Min Lot Size", "min_lot_size", CellType.NUMBER_OR_ZERO),
        Field("Rounding Value", "rounding_value", CellType.NUMBER_OR_ZERO),
        Field("Max Stock", "max_stock", CellType.NUMBER_OR_ZERO),
        Field("Base UoM", "base_uom"),
        Field("Material Group", "material_group"),
        Field("Material Group Desc", "material_group_desc"),
    ),
)

ERP_EXTRACTS = (REQUISITIONS, RESERVATIONS, STOCK, ORDERS, MATERIALS)
ERP_KINDS = tuple(extract.kind for extract in ERP_EXTRACTS)

SUPPLIER_ITEM_LIST = "supplier_item_list"
ITEM_LIST = "item_list"
UNIT_CONVERSION = "unit_conversion"

# The purchasing lists have no fixed headers, so each column role maps to the keywords that
# identify its header.
LIST_ROLES = {
    SUPPLIER_ITEM_LIST: {
        "material": ("material",),
        "vendor_number": ("supplier", "number"),
        "vendor_name_platform": ("supplier", "name"),
        "contract_name": ("contract",),
        "catalog_item_number": ("catalog", "item"),
        "uom_target": ("unit", "target"),
    },
    ITEM_LIST: {
        "material": ("material",),
        "commodity_name": ("commodity",),
    },
}

FILE_KINDS = (*ERP_KINDS, *LIST_ROLES, UNIT_CONVERSION)


def list_columns(kind: str) -> list[str]:
    """Return the columns that a purchasing list adds to the plan."""
    return [role for role in LIST_ROLES[kind] if role != "material"]
