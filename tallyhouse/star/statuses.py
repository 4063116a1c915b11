"""Canonical statuses that decouple reports from the shop system's raw status values."""

from __future__ import annotations

from tallyhouse.functions.expressions import first_label, map_lookup

# Mappings from shop system status values to canonical statuses.
ORDER_STATUSES = {
    "cancelled": "CANCELLED",
    "completed": "COMPLETED",
    "archived": "ARCHIVED",
    "draft": "DRAFT",
}
ORDER_PAYMENT_STATUSES = {
    "paid": "PAID",
    "partial": "PARTIALLY_PAID",
    "refunded": "REFUNDED",
    "pending": "PENDING",
}
PAYMENT_STATUSES = {"paid": "SUCCESS", "voided": "FAILED", "refunded": "REFUNDED"}
SHIPMENT_STATUSES = {
    "received": "DELIVERED",
    "fulfilled": "SHIPPING",
    "packed": "PACKED",
    "cancelled": "CANCELLED",
    "error": "FAILED",
}

_PAID = "payment_status = 'paid'"
_PACKED = "packed_status = 'packed'"
_FULFILLMENT_STATE_RULES = {
    "CANCELLED": "status = 'cancelled'",
    "RETURNED": "fulfillment_status = 'restocked'",
    "PARTIALLY_FULFILLED": "fulfillment_status = 'partial'",
    "COMPLETED": f"{_PAID} AND {_PACKED} AND received_status = 'received'",
    "SHIPPED_PAID": f"{_PAID} AND {_PACKED}",
    "SHIPPED_COD": _PACKED,
    "PAID_PROCESSING": _PAID,
}

ORDER_STATES = {
    "state": f"coalesce({map_lookup('status', ORDER_STATUSES)}, 'OPEN')",
    "payment_state": f"coalesce({map_lookup('payment_status', ORDER_PAYMENT_STATUSES)}, 'UNPAID')",
    "fulfillment_state": first_label(_FULFILLMENT_STATE_RULES, "IN_PROGRESS"),
}


def payment_state(status: str) -> str:
    """Return a SQL expression for the canonical status of a single payment."""
    return f"coalesce({map_lookup(status, PAYMENT_STATUSES)}, 'PENDING')"


def shipment_state(status: str) -> str:
    """Return a SQL expression for the canonical status of a single shipment."""
    return f"coalesce({map_lookup(status, SHIPMENT_STATUSES)}, 'PENDING')"
