"""Business rules that the daily job applies, gathered in one frozen object.

The defaults reproduce the daily replenishment rules: the plan rounds the
net demand to the nearest ten, fills missing master values with fixed
defaults, and raises exceptions on fixed thresholds.  A caller can change
any of them with ``dataclasses.replace`` without touching the operators.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Policy:
    # Defaults used when the plan finds no stock or no product row.
    default_stock: int = 0
    default_safety_stock: int = 50
    default_unit_price: Decimal = Decimal("100.00")
    # Order terms used when no active product matches a plan line.
    default_pack_size: int = 1
    default_moq: int = 1
    default_unit: str = "pièce"
    # Orders are rounded to the nearest multiple of this, halves up.
    rounding_multiple: int = 10
    # Exception thresholds; every comparison is strict.
    large_order_qty: int = 1000
    high_value_amount: Decimal = Decimal("50000")
    low_stock_ratio: Decimal = Decimal("0.5")
    currency: str = "MAD"


DEFAULT_POLICY = Policy()
