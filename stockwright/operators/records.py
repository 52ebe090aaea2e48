"""Format purchase items as import records for the purchasing system.

The two record types have different schemas, so fields are named by position, ``c00`` to ``c33``.
Nulls are exported as empty fields. Defaults apply only when a column is missing from the source,
not when its value is null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, posexplode, replace, split, substring

from stockwright.functions.numbers import format_decimal
from stockwright.functions.optional import (
    ABSENT_COLUMNS,
    CATALOG_ITEM_NAME,
    column_or,
    select_existing,
)
from stockwright.settings import RunSettings

# The two header records of the import format, in field order.
REQUISITION_HEADER = (
    "Requisition",
    "Requisition Title",
    "Submit for Approval?",
    "Need By Date",
    "Justification",
    "Requested By (Email)",
    "Requested By (Login)",
    "Delivery Location Code",
    "Requisition Type",
    "Trial?",
    "Urgent",
    "Budget",
    "Buyer Group",
    "Purchasing Organization",
    "PO Type",
    "ERP Requisition Number",
    "Maintenance Service?",
)
REQUEST_LINE_HEADER = (
    "Request Line",
    "Line Number",
    "Catalog Item Number",
    "Catalog Item Name",
    "Non-Catalog Item Description",
    "Quantity",
    "Price",
    "Need By Date",
    "Transmission Emails",
    "Supplier Name",
    "Supplier Number",
    "Unit of Measure Code",
    "Commodity Name",
    "Contract Name",
    "Currency Code",
    "Chart of Accounts",
    "Account Segment 1",
    "Account Segment 2",
    "Account Segment 3 (Reservation)",
    "Account Segment 4",
    "Payment Terms",
    "Shipping Terms",
    "Item Type",
    "Permitted Plants",
    "GL Account",
    "Valuation Class",
    "Maintenance Order Number",
    "Tax Classification",
    "Buyer Group",
    "Price Per",
    "Net Price",
    "Original ERP PR Number",
    "Supplier Number (line)",
    "Contract Name (line)",
)

FIELD_NAMES = tuple(f"c{position:02d}" for position in range(len(REQUEST_LINE_HEADER)))
ITEM_KEY = ("row_seq", "master_seq")

# Plan columns used to build the records. Only these need to be persisted for a later export.
EXPORTED_COLUMNS = (
    "req_number",
    "doc_type",
    "description",
    "justification",
    "converted_qty",
    "converted_price",
    "currency",
    "uom_target",
    "uom_erp",
    "final_requirement_date",
    "vendor_number",
    "vendor_name_platform",
    "vendor_name",
    "contract_name",
    "catalog_item_number",
    CATALOG_ITEM_NAME,
    "commodity_name",
    "buyer_group",
    "plant",
    "storage_location",
    "account_category",
    "reservation_number",
    ABSENT_COLUMNS,
)

# The import format's maximum title length, and defaults for columns missing from an extract.
TITLE_LENGTH = 100
DEFAULT_DOCUMENT_TYPE = "STANDARD"
DEFAULT_CURRENCY = "USD"
DEFAULT_ACCOUNT_CATEGORY = "K"


def select_export_columns(plan_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select a plan's key, export columns and ``extra_cols`` before it is persisted."""
    return select_existing(
        plan_df, *dict.fromkeys([*ITEM_KEY, *EXPORTED_COLUMNS, *extra_cols])
    )


def _align_to_header(
    header: Sequence[str], values: Mapping[str, Column | str]
) -> list[Column]:
    """Return fields in header order. The first is the record type; unmapped fields are empty."""
    empty = lit("")
    fields = {header[0]: header[0], **values}
    return [lit(fields[name]) if name in fields else empty for name in header]


def _compact_date(col_name: str) -> Column:
    return replace(col(col_name).cast("string"), lit("-"))


def requisition_fields(
    items_df: DataFrame,
    settings: RunSettings,
    need_by_col: str = "final_requirement_date",
) -> list[Column]:
    """Build the 17 requisition record fields, taking the need-by date from ``need_by_col``."""
    return _align_to_header(
        REQUISITION_HEADER,
        {
            "Requisition Title": substring(
                column_or(items_df, "description", ""), 1, TITLE_LENGTH
            ),
            "Submit for Approval?": "Yes",
            "Need By Date": _compact_date(need_by_col),
            "Justification": col("justification"),
            "Delivery Location Code": settings.delivery_location,
            "Requisition Type": column_or(items_df, "doc_type", DEFAULT_DOCUMENT_TYPE),
            "Trial?": "No",
            "Urgent": "No",
            "Buyer Group": column_or(items_df, "buyer_group"),
            "Purchasing Organization": settings.purchasing_org,
            "ERP Requisition Number": column_or(items_df, "req_number"),
            "Maintenance Service?": "No",
        },
    )


def request_line_fields(
    items_df: DataFrame, settings: RunSettings, line_number: Column | str = "1"
) -> list[Column]:
    """Build the 34 request line record fields."""
    plant = column_or(items_df, "plant", settings.default_plant)
    supplier = column_or(items_df, "vendor_number")
    contract = column_or(items_df, "contract_name")
    return _align_to_header(
        REQUEST_LINE_HEADER,
        {
            "Line Number": line_number,
            "Catalog Item Number": column_or(items_df, "catalog_item_number"),
            "Catalog Item Name": column_or(items_df, CATALOG_ITEM_NAME),
            "Non-Catalog Item Description": column_or(items_df, "description"),
            "Quantity": format_decimal(col("converted_qty")),
            "Price": format_decimal(col("converted_price")),
            "Need By Date": _compact_date("final_requirement_date"),
            "Supplier Name": column_or(
                items_df, "vendor_name_platform", column_or(items_df, "vendor_name")
            ),
            "Supplier Number": supplier,
            "Unit of Measure Code": column_or(
                items_df, "uom_target", column_or(items_df, "uom_erp")
            ),
            "Commodity Name": column_or(items_df, "commodity_name"),
            "Contract Name": contract,
            "Currency Code": column_or(items_df, "currency", DEFAULT_CURRENCY),
            "Account Segment 1": plant,
            "Account Segment 2": column_or(items_df, "storage_location"),
            "Account Segment 3 (Reservation)": col("reservation_number"),
            "Item Type": "Goods",
            "Permitted Plants": plant,
            "Valuation Class": column_or(
                items_df, "account_category", DEFAULT_ACCOUNT_CATEGORY
            ),
            "Buyer Group": column_or(items_df, "buyer_group"),
            "Price Per": "1",
            "Original ERP PR Number": column_or(items_df, "req_number"),
            "Supplier Number (line)": supplier,
            "Contract Name (line)": contract,
        },
    )


def _to_record_table(items_df: DataFrame, fields: Sequence[Column]) -> DataFrame:
    records_df = items_df.select(*ITEM_KEY, *fields).toDF(
        *ITEM_KEY, *FIELD_NAMES[: len(fields)]
    )
    field_exprs = [
        f"coalesce({name}, '') AS {name}" for name in FIELD_NAMES[: len(fields)]
    ]
    return records_df.selectExpr(*ITEM_KEY, *field_exprs)


def requisition_records(items_df: DataFrame, settings: RunSettings) -> DataFrame:
    """Build one requisition record per item."""
    return _to_record_table(items_df, requisition_fields(items_df, settings))


def request_line_records(items_df: DataFrame, settings: RunSettings) -> DataFrame:
    """Build one request line record per item."""
    return _to_record_table(items_df, request_line_fields(items_df, settings))


def header_records(prefix: str = "") -> Column:
    """Return a load file's two header records as a nested array, prepending ``prefix`` to the first."""
    lines = [prefix + ";".join(REQUISITION_HEADER), ";".join(REQUEST_LINE_HEADER)]
    return array(*[split(lit(line), ";") for line in lines])


def item_records(items_df: DataFrame, settings: RunSettings) -> Column:
    """Return an item's requisition and request line records as an array of field arrays."""
    return array(
        array(*requisition_fields(items_df, settings)),
        array(*request_line_fields(items_df, settings)),
    )


def explode_records(
    df: DataFrame, records: Column, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode ``records`` into one 34-field row per non-null record, preserving row order.

    ``keep`` lists columns of ``df`` to retain and may include ``position``, the record's array index.
    """
    field_exprs = [
        f"coalesce(get(record, {i}), '') AS {name}"
        for i, name in enumerate(FIELD_NAMES)
    ]
    exploded_df = df.select("*", posexplode(records).alias("position", "record"))
    return exploded_df.filter(col("record").isNotNull()).selectExpr(*keep, *field_exprs)
