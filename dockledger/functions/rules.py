"""Row-level business rules that derive statuses and labels."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import add_months, coalesce, col, lit, when

from dockledger.functions import ColumnOrName, as_column
from dockledger.functions.text import contains_ignore_case, decode_codes, flag_label
from dockledger.functions.times import day_of

# Display labels for transfer line interface codes.
INTERFACE_LABELS = {
    "INT_WSH": "Interfaced to Shipping",
    "AWT_WSH": "Awaiting interface to Shipping",
    "ERR_WSH": "Shipping interface error",
    "INT_OM": "Interfaced to Order Management",
    "AWT_OM": "Awaiting interface to Order Management",
    "ERR_OM": "Order Management interface error",
}

# Display labels for delivery release codes.
RELEASE_LABELS = {
    "R": "Ready to Release",
    "S": "Released to Warehouse",
    "Y": "Staged",
    "C": "Shipped",
    "B": "Backordered",
    "N": "Not Ready for Release",
    "D": "Cancelled",
    "X": "Not Applicable",
}

# Age bands and their exclusive upper bounds, in hours.
AGE_BANDS = {
    "0 Day": 24,
    "1 Day": 48,
    "2 Day": 72,
    "3-5 Days": 120,
    "5-30 Days": 720,
    "more than 30 Days": float("inf"),
}

# Sales lines in this status expire after one month. Export order types are exempt.
AWAITING_RESERVATION = "Manual Reservation Required"
EXPORT_ORDER_TYPE = "SDA - Ekspor"
EXPIRED_RESERVATION_STATUS = "Cancelled"


def _first_matching_label(conditions: dict[str, Column]) -> Column:
    """Return the first label whose condition is true, or null if none match."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items())
    )


def interface_label(code: ColumnOrName) -> Column:
    return decode_codes(code, INTERFACE_LABELS)


def release_label(code: ColumnOrName) -> Column:
    return decode_codes(code, RELEASE_LABELS)


def fulfillment_status() -> Column:
    """Derive a transfer line's fulfillment status from its quantities, falling back to the stored status.

    A null quantity means that the step has not happened, which differs from a quantity of zero.
    """
    requested, shipped, delivered, received = (
        col(f"{step}_qty") for step in ("requested", "shipped", "delivered", "received")
    )
    stored_status = col("status_lookup")
    is_shipped = shipped > 0
    is_delivered = delivered > 0
    is_in_transit = is_shipped & received.isNull()
    status_conditions = {
        "Shipped and Received": is_shipped & is_delivered & (received == requested),
        "In Transit Shipped": is_in_transit & delivered.isNull(),
        "In Transit Delivered": is_in_transit & is_delivered,
        "Partially Shipped and Partially Received": (shipped < requested)
        & (received == shipped),
        "Shipped and Partially Received": is_shipped & (received < requested),
        "Awaiting Fulfillment": shipped.isNull() & (stored_status == "OPEN"),
    }
    return coalesce(_first_matching_label(status_conditions), stored_status)


def lot_control_label(code: ColumnOrName) -> Column:
    return flag_label(as_column(code) == 2, "Full Lot Control", "No Control")


def print_label(status: ColumnOrName) -> Column:
    """Label a status as printed if it is 'Y' or contains 'print' in any case, including 'not printed'."""
    is_printed = contains_ignore_case(status, "PRINT") | (as_column(status) == "Y")
    return flag_label(is_printed, "PRINTED", "NOT PRINTED")


def age_band(hours: ColumnOrName) -> Column:
    """Bucket a duration in hours into an age band. Negative values fall in the first band; null stays null."""
    return _first_matching_label(
        {band: as_column(hours) < threshold for band, threshold in AGE_BANDS.items()}
    )


def apply_reservation_expiry(
    status: ColumnOrName,
    order_type: ColumnOrName,
    created_at: ColumnOrName,
    today: date,
    exempt_type: str,
) -> Column:
    """Return the sales line status, marking non-exempt manual reservations older than one month as cancelled."""
    status = as_column(status)
    is_stale = day_of(created_at) < add_months(lit(today), -1)
    is_expired = (
        (status == AWAITING_RESERVATION)
        & is_stale
        & ~contains_ignore_case(order_type, exempt_type)
    )
    return when(is_expired, EXPIRED_RESERVATION_STATUS).otherwise(status)
