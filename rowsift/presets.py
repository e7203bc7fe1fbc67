"""The sales-order presets: column names and constants of the two rule sets.

Everything specific to the order table lives here; the operators take these
as parameters, so they work on any table.
"""

from __future__ import annotations

import datetime as dt

# Columns that together identify a duplicate in the row-flagging set and in
# the audit's duplicate report.
DUPLICATE_KEY = ["order_id", "customer_id", "order_date", "unit_price", "quantity"]
# The audit's clean table keeps one row per this key.
CLEAN_KEY = ["order_id", "customer_id", "order_date"]
# Columns whose NULL is a Missing Values issue in the row-flagging set.
REQUIRED_COLUMNS = ["order_id", "customer_id", "email", "order_date", "unit_price", "quantity"]
# Columns counted by the audit's NULL report, in report order.
AUDIT_NULL_COLUMNS = ["order_id", "customer_id", "email", "province", "unit_price", "quantity", "order_date"]
# The account that guest checkouts are booked on; its orders come from many people.
GUEST_ACCOUNT = "CUST0000001"
# Contact columns of the audit's completeness report.
CONTACT_COLUMNS = ["email", "phone", "province"]

# Orders dated after this day are in the future for both rule sets.
CUTOFF = dt.date(2024, 7, 1)
CUTOFF_TEXT = "2024-07-01"

# Valid email in the row-flagging set (tested on the stripped value).
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+\-]+@[a-zA-Z0-9.\-]+\.[a-zA-Z]{2,}\z"
# Placeholder customer ids that the row-flagging set reports as referential issues.
PLACEHOLDER_ID_PATTERN = r"^CUST9[0-9]{4}\z"
# The standard phone form.
PHONE_PATTERN = r"^\+1-[0-9]{3}-[0-9]{3}-[0-9]{4}\z"
# The audit's loose email shape, a SQL LIKE pattern.
AUDIT_EMAIL_LIKE = "%_@__%.__%"

# Price outliers: above this many times the given quantile of parsed prices.
OUTLIER_QUANTILE = 0.99
OUTLIER_FACTOR = 3.0
# Audit outliers: above this many times the mean positive price.
AUDIT_OUTLIER_FACTOR = 50.0

# Issue codes of the row-flagging set, in evaluation order, with severity and
# the check each reports under.
ROW_CODES = [
    ("NULL_ORDER_ID", "CRITICAL", "Missing Values"),
    ("NULL_CUSTOMER_ID", "CRITICAL", "Missing Values"),
    ("NULL_EMAIL", "CRITICAL", "Missing Values"),
    ("NULL_ORDER_DATE", "CRITICAL", "Missing Values"),
    ("NULL_UNIT_PRICE", "CRITICAL", "Missing Values"),
    ("NULL_QUANTITY", "CRITICAL", "Missing Values"),
    ("DUPLICATE", "CRITICAL", "Duplicates"),
    ("INVALID_EMAIL", "WARNING", "Invalid Email"),
    ("INVALID_PRICE", "CRITICAL", "Invalid Price"),
    ("PRICE_OUTLIER", "WARNING", "Price Outliers"),
    ("INVALID_QTY", "CRITICAL", "Invalid Quantity"),
    ("INVALID_PROVINCE", "WARNING", "Invalid Province"),
    ("FUTURE_DATE", "CRITICAL", "Future Dates"),
    ("SHIP_BEFORE_ORDER", "CRITICAL", "Ship < Order Date"),
    ("INVALID_DISCOUNT", "WARNING", "Invalid Discount"),
    ("WHITESPACE", "INFO", "Whitespace Issues"),
    ("REF_INTEGRITY", "WARNING", "Referential Integrity"),
]
# Codes that need other rows (not row-local), left out of streaming checks.
NON_LOCAL_CODES = {"DUPLICATE", "PRICE_OUTLIER"}
# Codes that send a non-duplicate row to quarantine.
QUARANTINE_CODES = ["INVALID_PRICE", "FUTURE_DATE", "SHIP_BEFORE_ORDER"]

# Severity weights of the weighted quality score.
SCORE_WEIGHTS = {"CRITICAL": 2.0, "WARNING": 0.5, "INFO": 0.1}

# The six shadow columns the row-flagging set derives, in output order.
SHADOW_COLUMNS = ["_unit_price_num", "_qty_num", "_province_std", "_order_dt", "_ship_dt"]
