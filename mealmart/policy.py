"""Business constants for the marketplace."""

from datetime import date
from decimal import Decimal

# Charges added to the order subtotal.
TAX_RATE = Decimal("0.13")
DELIVERY_FEE = Decimal("3.99")

# Base values for id generation when a table is empty.
ORDER_ID_BASE = 6000
PAYMENT_ID_BASE = 9000

# Lookback windows for baselines and recent sales, and for a customer's last order.
RECENT_DAYS = 30
ACTIVE_DAYS = 60

# Minimum order counts for the medium and high customer activity levels.
MEDIUM_ACTIVITY_ORDERS = 5
HIGH_ACTIVITY_ORDERS = 15

# Inclusive hour ranges of the lunch and dinner peaks.
PEAK_HOURS = ((11, 14), (18, 21))

# Default as-of date for the predefined queries.
REPORTING_DATE = date(2025, 7, 1)
