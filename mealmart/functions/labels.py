"""XML shipping label helpers. These use string matching because some carrier XML is malformed."""

from __future__ import annotations

from xml.sax.saxutils import escape

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_count,
    regexp_extract,
    replace,
)

from mealmart.functions import ColumnOrName, as_column

# The tracking number element, and the tag after which courier notes are inserted.
TRACKING_NUMBER_PATTERN = "<trackingNumber>([^<]+)</trackingNumber>"
CARRIER_CLOSING_TAG = "</carrier>"


def is_tracked(label: ColumnOrName) -> Column:
    """Check for a non-empty tracking number element (case-insensitive); false for null."""
    return coalesce(
        as_column(label).rlike(f"(?i){TRACKING_NUMBER_PATTERN}"), lit(False)
    )


def extract_tracking_number(label: ColumnOrName) -> Column:
    """Return the first tracking number (case-sensitive tag match), or null if there is none."""
    return nullif(regexp_extract(label, TRACKING_NUMBER_PATTERN, 1), lit(""))


def count_carriers(label: ColumnOrName) -> Column:
    return regexp_count(label, lit(CARRIER_CLOSING_TAG))


def add_note(label: ColumnOrName, note: str) -> Column:
    """Insert a note element after every carrier element."""
    return replace(
        label,
        lit(CARRIER_CLOSING_TAG),
        lit(f"{CARRIER_CLOSING_TAG}<note>{escape(note)}</note>"),
    )
