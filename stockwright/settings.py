"""Configuration for a planning run."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date, timedelta

# Strings that spreadsheets and ERP exports use to represent a missing value.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


@dataclass(frozen=True)
class CellRules:
    """Options for parsing the text cells of an extract.

    Attributes:
        missing_markers: Strings treated as null. Remove any that are valid codes in your data,
            such as ``NA``.
        stock_decimal_comma: Whether stock accepts a decimal comma like other numeric fields. By
            default it does not, and ``3,5`` is treated as zero stock.
        extra_date_formats: Fallback Spark date patterns for cells neither ISO nor day-first.
        line_breaks_in_cells: Whether the cells of a CSV extract may contain line breaks. If
            false, Spark can split a large file across tasks.
    """

    missing_markers: tuple[str, ...] = MISSING_MARKERS
    stock_decimal_comma: bool = False
    extra_date_formats: tuple[str, ...] = ()
    line_breaks_in_cells: bool = True


DEFAULT_CELL_RULES = CellRules()


@dataclass(frozen=True)
class RunSettings:
    """Settings that, together with the input data, fully determine a run's output.

    Attributes:
        run_date: The planning date. Its default is the only place the system clock is read.
        spot_lead_time_days: The minimum lead time for a purchase without a contract.
        default_plant: The plant exported when the requisitions have no plant column.
        purchasing_org: The purchasing organization on every exported requisition.
        delivery_location: The delivery location on every exported requisition.
        cells: The rules for parsing text cells.
    """

    run_date: date = field(default_factory=date.today)
    spot_lead_time_days: int = 19
    default_plant: str = "PLANT1"
    purchasing_org: str = "PO01"
    delivery_location: str = "PLANT1"
    cells: CellRules = DEFAULT_CELL_RULES

    def __post_init__(self) -> None:
        if self.spot_lead_time_days < 0:
            raise ValueError(
                f"spot_lead_time_days is negative: {self.spot_lead_time_days}"
            )

    @property
    def minimum_date(self) -> date:
        """The earliest need-by date for a spot buy."""
        return self.run_date + timedelta(days=self.spot_lead_time_days)

    def on(self, run_date: date) -> RunSettings:
        """Return a copy of these settings with the given ``run_date``."""
        return replace(self, run_date=run_date)


# Named queries default to a fixed run date so that their results are reproducible.
REPORT_SETTINGS = RunSettings(run_date=date(2025, 6, 2))
