"""Dashboard filter selection and its predicates."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from farelane.domain import PAYMENT_CODES, REPORTING_START


@dataclass(frozen=True)
class Selection:
    """Filters on pickup date range (inclusive), pickup borough and payment method.

    Selecting no borough, or no known payment method, disables that filter. The default selects
    all payment methods, which is stricter: it excludes trips with a null or unrecognized code.
    """

    start: date = REPORTING_START
    end: date | None = None
    boroughs: Sequence[str] = ()
    payment_methods: Sequence[str] = tuple(PAYMENT_CODES)

    def covers_day(self, date_col: str) -> Column:
        """Return a predicate matching the selected date range."""
        if self.end is None:
            return col(date_col) >= self.start
        return col(date_col).between(self.start, self.end)

    def covers_borough(self, borough_col: str) -> Column:
        """Return a predicate matching the selected borough names exactly."""
        return col(borough_col).isin(*self.boroughs) if self.boroughs else lit(True)

    def covers_payment(self, payment_type_col: str) -> Column:
        """Return a predicate matching the codes of the selected payment methods."""
        codes = [
            code for name, code in PAYMENT_CODES.items() if name in self.payment_methods
        ]
        return col(payment_type_col).isin(*codes) if codes else lit(True)
