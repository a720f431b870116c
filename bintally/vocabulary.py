"""Codes that the warehouse management system uses in its feeds."""

# Stock transaction types that count as bin activity.
MOVEMENT_TYPES = (
    "RECEIVE_USABLE",
    "RECEIVE_DAMAGED",
    "RECEIVE_EXPIRED",
    "SHORTAGE",
    "DAMAGE",
    "UNDAMAGE",
    "TRANSFER_USABLE",
    "TRANSFER_DAMAGED",
    "TRANSFER_EXPIRED",
    "DISPOSE_DAMAGED",
    "DISPOSE_EXPIRED",
    "PICK_TRANSFER",
    "PICK_SHORTAGE",
    "PICK_DAMAGE",
    "EXPIRE",
    "UNEXPIRE",
    "SHIPPING",
    "EXTERNAL_SHIPPING",
)

# Movement types that transfer stock from one storage bin to another.
TRANSFER_TYPES = ("TRANSFER_USABLE", "TRANSFER_DAMAGED", "TRANSFER_EXPIRED")

# Statuses of an audit that is still in progress. COMPLETED1 is not one of them.
ONGOING_STATUSES = (
    "RECEIVED",
    "AUDITING1",
    "ALLOCATED1",
    "EXCEPTION1",
    "AUDITING2",
    "ALLOCATED2",
    "EXCEPTION2",
    "COMPLETED2",
    "AUDITING3",
    "ALLOCATED3",
    "EXCEPTION3",
    "COMPLETED3",
)

# The status of a cancelled audit.
CANCELLED = "CANCELLED"

# The type of an audit that counts whole bins.
CONTAINER_AUDIT = "CONTAINER"

# The container transaction type that relocates a bin.
MOVE = "MOVE"
