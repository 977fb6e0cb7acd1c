"""Sales, margin and inventory analytics for a wholesale distributor's ERP data, on Spark."""

from tallyhouse.functions.calendar import DateRange
from tallyhouse.semantic.context import FilterContext
from tallyhouse.semantic.evaluation import evaluate
from tallyhouse.semantic.grouping import MONTH, QUARTER, YEAR, drill_levels
from tallyhouse.semantic.model import SemanticModel
from tallyhouse.session import create_session
from tallyhouse.sources.dataset import ErpDataset
from tallyhouse.sources.store import TableStore

__all__ = [
    "MONTH",
    "QUARTER",
    "YEAR",
    "DateRange",
    "ErpDataset",
    "FilterContext",
    "SemanticModel",
    "TableStore",
    "create_session",
    "drill_levels",
    "evaluate",
]
