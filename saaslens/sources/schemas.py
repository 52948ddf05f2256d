"""Declared schemas and data rules of the six raw tables.

Identifiers are 64-bit, money is decimal(10,2) (channel spend
decimal(12,2)), timestamps carry no time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(10, 2)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PLANS = _schema(
    ("plan_id", LongType()),
    ("plan_name", StringType()),
    ("monthly_price", MONEY),
    ("billing_cycle", StringType()),
)

USERS = _schema(
    ("user_id", LongType()),
    ("full_name", StringType()),
    ("email", StringType()),
    ("company_name", StringType()),
    ("industry", StringType()),
    ("company_size", StringType()),
    ("country", StringType()),
    ("acquisition_channel", StringType()),
    ("signup_date", DateType()),
)

SUBSCRIPTIONS = _schema(
    ("subscription_id", LongType()),
    ("user_id", LongType()),
    ("plan_id", LongType()),
    ("start_date", DateType()),
    ("end_date", DateType()),
    ("status", StringType()),
    ("mrr", MONEY),
    ("cancellation_reason", StringType()),
)

PRODUCT_EVENTS = _schema(
    ("event_id", LongType()),
    ("user_id", LongType()),
    ("event_timestamp", TimestampNTZType()),
    ("event_type", StringType()),
    ("feature_category", StringType()),
)

SUPPORT_TICKETS = _schema(
    ("ticket_id", LongType()),
    ("user_id", LongType()),
    ("created_at", TimestampNTZType()),
    ("resolved_at", TimestampNTZType()),
    ("priority", StringType()),
    ("category", StringType()),
    ("satisfaction_rating", ShortType()),
)

CHANNEL_SPEND = _schema(
    ("channel", StringType()),
    ("spend_month", DateType()),
    ("spend", DecimalType(12, 2)),
)

SCHEMAS: dict[str, StructType] = {
    "plans": PLANS,
    "users": USERS,
    "subscriptions": SUBSCRIPTIONS,
    "product_events": PRODUCT_EVENTS,
    "support_tickets": SUPPORT_TICKETS,
    "channel_spend": CHANNEL_SPEND,
}

# Primary key column of each keyed table.
PRIMARY_KEYS: dict[str, str] = {
    "plans": "plan_id",
    "users": "user_id",
    "subscriptions": "subscription_id",
    "product_events": "event_id",
    "support_tickets": "ticket_id",
}

# (child table, column, parent table, parent key)
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("subscriptions", "user_id", "users", "user_id"),
    ("subscriptions", "plan_id", "plans", "plan_id"),
    ("product_events", "user_id", "users", "user_id"),
    ("support_tickets", "user_id", "users", "user_id"),
]

# Columns declared NOT NULL besides the primary keys.
REQUIRED: dict[str, list[str]] = {
    "plans": ["plan_name", "monthly_price", "billing_cycle"],
    "users": ["signup_date"],
    "subscriptions": ["start_date", "status", "mrr"],
    "product_events": ["event_timestamp", "event_type", "feature_category"],
    "support_tickets": ["created_at"],
}

# Declared maximum text lengths, in characters.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "plans": {"plan_name": 50, "billing_cycle": 20},
    "users": {
        "full_name": 100,
        "email": 150,
        "company_name": 150,
        "industry": 50,
        "company_size": 20,
        "country": 50,
        "acquisition_channel": 50,
    },
    "subscriptions": {"status": 20, "cancellation_reason": 100},
    "product_events": {"event_type": 50, "feature_category": 50},
    "support_tickets": {"priority": 20, "category": 50},
}

# The four segment statuses, compared exactly as stored.
STATUSES = ("active", "upgraded", "downgraded", "canceled")
CANCELED = "canceled"

# Ticket priorities in reporting order.
PRIORITY_ORDER = ("Urgent", "High", "Medium", "Low")
