"""Predicates on cleaned booking columns. Only status and payment mode are case-insensitive."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statuses that exclude a booking from all reports. Other spellings, such as Canceled, do not match.
CANCELLED_STATUSES = ("CANCELLED", "VOID")

# Bookings with this payment mode are routed to a separate report.
BTC_MODE = "BTC"


def normalise_status() -> Column:
    """Upper-case the status for case-insensitive comparison."""
    return F.upper("status")


def normalise_payment_mode() -> Column:
    """Upper-case the payment mode for case-insensitive comparison."""
    return F.upper("payment_mode")


def is_cancelled() -> Column:
    """Return whether the booking is cancelled or void. False for a blank status."""
    return normalise_status().isin(*CANCELLED_STATUSES)


def is_btc() -> Column:
    """Return whether the payment mode is BTC. False for a blank mode."""
    return normalise_payment_mode() == BTC_MODE


def has_booking_number() -> Column:
    """Return whether the booking has a non-empty booking number to use as its ledger key."""
    return F.col("booking_no") != ""
