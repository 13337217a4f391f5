"""Constants that decide pay, gathered in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

# English month names, January first; stored tables key months by these names.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)


@dataclass(frozen=True)
class PayPolicy:
    """Shift times, day-credit cut-off, rate multipliers and contribution rates.

    shift_start / shift_end are minutes after midnight (08:00 and 17:00).
    A day with more than ``full_day_hours`` worked earns a full day credit,
    any positive time earns half a day.  The hourly rate is the daily rate over
    ``hours_per_day`` rounded up, and the overtime rate is that times
    ``ot_multiplier`` rounded up again.  The attendance bonus is paid when
    full weekday credits reach working days minus Monday-Friday holidays
    minus ``bonus_slack_days``.
    """

    shift_start: int = 8 * 60
    shift_end: int = 17 * 60
    full_day_hours: float = 6.5
    hours_per_day: int = 8
    ot_multiplier: Decimal = Decimal("1.5")
    bonus_slack_days: int = 2
    epf_employee_rate: Decimal = Decimal("0.08")
    epf_employer_rate: Decimal = Decimal("0.12")
    etf_rate: Decimal = Decimal("0.03")
    default_employee_type: str = "Floor Staff (Unit K)"

    @property
    def shift_start_text(self) -> str:
        return f"{self.shift_start // 60:02d}:{self.shift_start % 60:02d}"

    @property
    def shift_end_text(self) -> str:
        return f"{self.shift_end // 60:02d}:{self.shift_end % 60:02d}"


DEFAULT_POLICY = PayPolicy()
