"""Numeric status and result codes exchanged between the refund desk and its clients."""

from enum import IntEnum

OK = 0
UNKNOWN_USER = -1
NO_BANK = 0
ACTIVATION_SUCCESS = "0"


class Status(IntEnum):
    """Workflow status of a return."""

    UNKNOWN = 0
    ACCEPTED = 100
    APPROVED = 150
    IN_PROGRESS = 200
    COMMITTED = 300
    PAUSED = 350
    CANCELLED = 400
    ACTIVATING = 500
    ACTIVATED = 600


class CardStatus(IntEnum):
    """Lifecycle status of a card."""

    IN_STOCK = 2
    AT_DEALER = 3
    SOLD = 5
    USED = 6
    ARCHIVED = 9
    DEFECTIVE = 10


class Payment(IntEnum):
    """Payment method for a refund."""

    BANK_TRANSFER = 1
    AT_DESK = 2


class AccessCode(IntEnum):
    """Error codes common to all calls."""

    UNKNOWN_KIND = -1
    RESTRICTED_MODE = 9001001


class FindCode(IntEnum):
    """Error codes for person lookups."""

    UNKNOWN_PERSON = 3


class OverlapCode(IntEnum):
    """Whether a return's ranges overlap each other or those of another return."""

    ITSELF = 1
    ANOTHER_RETURN = 2


class CheckCode(IntEnum):
    """Error codes for ranges that are not eligible for return."""

    NO_CARDS = 10001
    INVERTED_RANGE = 10002
    RANGE_TOO_WIDE = 10003
    WRONG_CARD_STATUS = 10006
    UNKNOWN_LOT = 10007
    WRONG_CARD_COUNT = 10012
    MIXED_LOTS = 10081
    MIXED_FRAUD_LOTS = 10082
    FRAUD_LOT_DIFFERS = 10083
    NO_PRICE = 10091
    ALREADY_RETURNED = 10101
    NO_ROLE = 10109
    UNUSABLE_DATA = 10991


class CreateCode(IntEnum):
    """Error codes for creating a return."""

    NO_RANGES = 20002
    BAD_BOUNDS = 20003
    RANGES_OVERLAP = 20004
    BAD_ACCOUNT = 20005
    NO_BANK = 20006
    NO_DENOMINATION = 20007
    ALREADY_RETURNED = 20011
    NOT_CONFIRMED = 20012
    NEEDS_SALES = 20014
    UNREADABLE_LIST = 20991


class ChangeCode(IntEnum):
    """Error codes for updating a return."""

    NOTHING_CHANGES = 30001
    PAID_AT_DESK = 30002
    NO_BANK = 30003
    MOVE_NOT_ALLOWED = 30004
    CARDS_CLAIMED = 30011
    CANCELLED = 30021
    NO_LONGER_EDITABLE = 30022
    BAD_ACCOUNT = 30032
    NEEDS_SECURITY = 30034
    NEEDS_FINANCE = 30035
    NEEDS_SALES_OR_FINANCE = 30036
    NEEDS_SALES = 30037
    WRITE_OFF_FAILED = 30051
    RESTORE_FAILED = 30052
    UNKNOWN_RETURN = 30991


class CardCode(IntEnum):
    """Error codes for writing off cards, restoring them or recording them in the ledger."""

    NO_RANGES = 50901
    NOT_ALL_WRITTEN_OFF = 50915
    NOT_ALL_RESTORED = 50916
    HELD_BY_ANOTHER_RETURN = 60001


class ActivationCode(IntEnum):
    """Error codes for queueing a return's cards for activation."""

    QUEUED_BY_ANOTHER_RETURN = 70001
    CARD_NOT_SOLD = 70002
    NOT_APPROVED = 70003
    ALREADY_ACTIVATED = 70004
    TOO_SOON = 70005
    BAD_PHONE_NUMBER = 70006
    NO_SUBSCRIBER = 70007
    RANGES_OVERLAP = 70008
    PHONE_NOT_ALLOWED = 70099


class SessionCode(IntEnum):
    """Error codes for session validation."""

    UNKNOWN_SESSION = 81002
    STALE_SESSION = 81003
    NO_SINGLE_LOGON_TODAY = 82001
    RANGES_DIFFER = 82002
    NO_SINGLE_RECENT_LOGON = -98003


class Action(IntEnum):
    """Audit log event types."""

    RANGE_PASSED = 400
    FRAUD_RANGE_PASSED = 410
    MIXED_RANGE_PASSED = 420
    RETURN_CHANGED = 500
    WRONG_CARD_STATUS = 651
    VISITOR_ADDED = 700
    RANGE_REFUSED = 1001
    RETURN_CREATED = 1200
    WRITTEN_OFF = 1400
    WRITE_OFF_FAILED = 1451
    RESTORED = 1500
    RESTORE_FAILED = 1551
    CALL_REFUSED = 2001
