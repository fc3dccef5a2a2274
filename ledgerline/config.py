"""Processing settings shared by the cleaning, scoring and aggregation operators."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import date, datetime
from decimal import Decimal

# Default clock and reporting date. Jobs take these as arguments so a rerun over the
# same tables gives the same answer; pass the real clock when scheduling them.
DEFAULT_NOW = datetime(2025, 7, 15, 0, 0, 0)
DEFAULT_AS_OF = date(2025, 3, 31)
DEFAULT_YEAR_MONTH = (2025, 3)

# Columns a transaction batch must carry before it can be processed.
REQUIRED_COLUMNS = ("transaction_id", "bank_id", "customer_id", "amount", "transaction_date")

# Transaction types accepted as they are; anything else becomes UNKNOWN.
TRANSACTION_TYPES = ("TRANSFER", "DEPOSIT", "WITHDRAWAL", "PAYMENT")
UNKNOWN_TYPE = "UNKNOWN"
NO_DESCRIPTION = "No description"


@dataclass(frozen=True)
class ProcessingConfig:
    """Thresholds of batch processing. Override single fields with ``with_``."""

    max_transaction_amount: Decimal = Decimal("1000000")
    min_transaction_amount: Decimal | None = None
    anomaly_threshold_std: float = 3.0
    currency_precision: int = 2
    remove_duplicates: bool = True
    handle_outliers: bool = True
    required_columns: tuple[str, ...] = field(default=REQUIRED_COLUMNS)
    # Largest number of rows a side may have to be broadcast to every task.
    max_broadcast_rows: int = 2_000_000

    def with_(self, **changes) -> "ProcessingConfig":
        return replace(self, **changes)


DEFAULT_CONFIG = ProcessingConfig()
