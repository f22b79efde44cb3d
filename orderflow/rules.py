"""Quality and anomaly rules as data.

A :class:`RuleProfile` holds the thresholds, the ordered anomaly reasons and
which text columns are normalised.  ``DEFAULT_RULES`` is the streaming job's
profile; ``NOTEBOOK_RULES`` is the notebook variant, which keeps category and
channel raw and names every other invalid row ``quality_rule_failed``.
"""

from __future__ import annotations

from dataclasses import dataclass

# Anomaly checks a profile can list, in the order it lists them:
#   non_positive_quantity   quantity <= 0
#   high_quantity           quantity >= high_quantity
#   high_value              order_amount >= high_value (NaN counts as high)
#   amount_mismatch         is_amount_consistent is false
#   quality_failed          quality_status is 'invalid'
CHECKS = ("non_positive_quantity", "high_quantity", "high_value", "amount_mismatch", "quality_failed")


@dataclass(frozen=True)
class RuleProfile:
    """Thresholds and the ordered list of (check, reason text) pairs."""

    name: str = "default"
    max_order_amount: float = 10000.0
    amount_tolerance: float = 0.05
    high_quantity: int = 20
    high_value: float = 5000.0
    reasons: tuple[tuple[str, str], ...] = (
        ("non_positive_quantity", "non_positive_quantity"),
        ("high_quantity", "unusually_high_quantity"),
        ("high_value", "high_value_order"),
        ("amount_mismatch", "amount_mismatch"),
    )
    normalised_text: tuple[str, ...] = ("customer_email", "category", "sales_channel")
    keeps_rule_flags: bool = True
    keeps_lineage: bool = True
    accepted_currencies: tuple[str, ...] = ("USD", "GBP", "EUR")
    late_event_minutes: int = 10

    def __post_init__(self) -> None:
        for check, _ in self.reasons:
            if check not in CHECKS:
                raise ValueError(f"unknown anomaly check {check!r}; expected one of {CHECKS}")


DEFAULT_RULES = RuleProfile()

NOTEBOOK_RULES = RuleProfile(
    name="notebook",
    reasons=(
        ("high_quantity", "unusually_high_quantity"),
        ("high_value", "high_value_order"),
        ("quality_failed", "quality_rule_failed"),
    ),
    normalised_text=("customer_email",),
    keeps_rule_flags=False,
    keeps_lineage=False,
)
