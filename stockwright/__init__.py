"""Material planning and purchasing on Spark: builds auditable purchase plans from ERP extracts."""

from stockwright.errors import InputError
from stockwright.plans.purchase_plan import buy_lines, consolidate, enrich, validate
from stockwright.plans.site_runs import run_sites
from stockwright.session import build_session
from stockwright.settings import CellRules, RunSettings
from stockwright.sources.inputs import InputFolder, PathWithLists, PlanInputs

__all__ = [
    "CellRules",
    "InputError",
    "InputFolder",
    "PathWithLists",
    "PlanInputs",
    "RunSettings",
    "build_session",
    "buy_lines",
    "consolidate",
    "enrich",
    "run_sites",
    "validate",
]
