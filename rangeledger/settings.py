"""The desk's business limits and default job arguments."""

from datetime import datetime, timezone

# Default for `as_of`. Batch jobs never read the system clock, so runs are reproducible.
SNAPSHOT_TIME = datetime(2024, 6, 30, 18, tzinfo=timezone.utc)

MAX_CHECK_WIDTH = 10_000
MAX_LIST_ITEM_LENGTH = 30
BANK_ACCOUNT_LENGTH = 23
SESSION_DAYS = 7

# A defective card is returnable only if this login marked it as defective at or after the cutoff.
SCRAP_LOGIN = "scrap_desk"
SCRAP_CUTOFF = datetime(2023, 3, 1, tzinfo=timezone.utc)

MIN_PHONE_NUMBER = 66_000_000
MAX_PHONE_NUMBER = 69_999_999
SECONDS_BETWEEN_ATTEMPTS = 30
SECONDS_BEFORE_COMPLETION = 5
LEASE_SECONDS = 30
LEASE_BATCH_SIZE = 10
MAX_LEASE_BATCH_SIZE = 100
