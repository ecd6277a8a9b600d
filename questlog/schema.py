"""Canonical event schema, event types and column groups.

Events arrive as one wide record: 14 shared identity columns plus the columns of each of the
five event types, which are NULL on rows of the other types. Landing files carry integers as
doubles (they have gaps) and timestamps and the install date as text; the staged event table
fixes the types below.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The five event types a client may send, compared exactly (case and blanks count).
EVENT_TYPES = ("session_start", "level_complete", "purchase_made", "powerup_used", "ad_watched")

# Allowed values of the categorical attributes, as declared by the event producer.
SEGMENTS = ("casual", "mid-core", "whale", "churned")
AB_TEST_GROUPS = ("control", "treatment")
PLATFORMS = ("iOS", "Android", "web")

# Columns that must be present for a raw row to be loadable.
REQUIRED_COLUMNS = ("event_id", "user_id", "session_id", "event_type", "event_timestamp")

# Session and profile grain attributes besides the key.
ATTRIBUTES = ("segment_id", "ab_test_group", "country_code", "platform", "device_type")

# Integer fields that land as doubles because of gaps.
INT_COLUMNS = (
    "session_number", "days_since_install", "days_since_last_session", "player_level",
    "in_game_currency_balance",
    "level_number", "attempt_number", "time_to_complete_seconds", "score", "stars_earned",
    "coins_earned", "xp_earned", "player_level_before", "player_level_after",
    "in_game_currency_before", "in_game_currency_after", "lifetime_purchase_count",
    "powerup_cost_coins", "level_attempt_number", "used_at_seconds", "inventory_before",
    "inventory_after",
    "ad_duration_seconds", "watch_duration_seconds", "reward_value", "currency_before",
    "currency_after",
)

# Money and fraction fields.
DOUBLE_COLUMNS = (
    "lifetime_spend_usd", "price_usd", "price_local_currency", "discount_percentage", "revenue_usd",
)

# Flag fields.
BOOLEAN_COLUMNS = (
    "is_payer", "boosters_purchased_mid_level", "is_first_purchase", "discount_applied",
    "is_ab_test_powerup", "completed", "reward_granted", "is_opted_in",
)

_S, _I, _D, _B = T.StringType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
_TS, _DATE = T.TimestampType(), T.DateType()

# The staged event table: 78 columns in presentation order.
EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", _S), T.StructField("event_type", _S),
    T.StructField("event_timestamp", _TS), T.StructField("ingestion_timestamp", _TS),
    T.StructField("event_date", _DATE), T.StructField("session_id", _S),
    T.StructField("user_id", _S), T.StructField("device_type", _S),
    T.StructField("platform", _S), T.StructField("country_code", _S),
    T.StructField("app_version", _S), T.StructField("os_version", _S),
    T.StructField("segment_id", _S), T.StructField("ab_test_group", _S),
    # session_start
    T.StructField("session_number", _I), T.StructField("days_since_install", _I),
    T.StructField("days_since_last_session", _I), T.StructField("acquisition_source", _S),
    T.StructField("acquisition_campaign_id", _S), T.StructField("player_level", _I),
    T.StructField("in_game_currency_balance", _I), T.StructField("lifetime_spend_usd", _D),
    T.StructField("is_payer", _B), T.StructField("install_date", _DATE),
    T.StructField("connection_type", _S),
    # level_complete
    T.StructField("level_id", _S), T.StructField("level_number", _I),
    T.StructField("attempt_number", _I), T.StructField("time_to_complete_seconds", _I),
    T.StructField("score", _I), T.StructField("stars_earned", _I),
    T.StructField("boosters_used", T.ArrayType(_S)),
    T.StructField("boosters_purchased_mid_level", _B), T.StructField("coins_earned", _I),
    T.StructField("xp_earned", _I), T.StructField("player_level_before", _I),
    T.StructField("player_level_after", _I), T.StructField("difficulty_modifier", _S),
    # purchase_made
    T.StructField("transaction_id", _S), T.StructField("product_id", _S),
    T.StructField("product_name", _S), T.StructField("product_category", _S),
    T.StructField("price_usd", _D), T.StructField("price_local_currency", _D),
    T.StructField("local_currency_code", _S), T.StructField("payment_method", _S),
    T.StructField("is_first_purchase", _B), T.StructField("purchase_context", _S),
    T.StructField("discount_applied", _B), T.StructField("discount_percentage", _D),
    T.StructField("promo_id", _S), T.StructField("in_game_currency_before", _I),
    T.StructField("in_game_currency_after", _I), T.StructField("lifetime_purchase_count", _I),
    # powerup_used
    T.StructField("powerup_id", _S), T.StructField("powerup_name", _S),
    T.StructField("powerup_source", _S), T.StructField("powerup_cost_coins", _I),
    T.StructField("level_attempt_number", _I), T.StructField("used_at_seconds", _I),
    T.StructField("outcome_after_use", _S), T.StructField("inventory_before", _I),
    T.StructField("inventory_after", _I), T.StructField("is_ab_test_powerup", _B),
    # ad_watched
    T.StructField("ad_id", _S), T.StructField("ad_network", _S), T.StructField("ad_format", _S),
    T.StructField("ad_duration_seconds", _I), T.StructField("watch_duration_seconds", _I),
    T.StructField("completed", _B), T.StructField("reward_granted", _B),
    T.StructField("reward_type", _S), T.StructField("reward_value", _I),
    T.StructField("placement_context", _S), T.StructField("is_opted_in", _B),
    T.StructField("revenue_usd", _D), T.StructField("currency_before", _I),
    T.StructField("currency_after", _I),
])

EVENT_COLUMNS = tuple(f.name for f in EVENT_SCHEMA.fields)

# Columns that reports read. When two copies of an event tie on ingestion time and landing
# day, these decide which copy is kept (see ``questlog.operators.cleaning.dedup_earliest``).
REPORTED_COLUMNS = (
    "event_id", "event_type", "event_timestamp", "session_id", "user_id", "device_type",
    "platform", "country_code", "segment_id", "ab_test_group",
    "acquisition_source", "acquisition_campaign_id", "install_date",
    "level_id", "level_number", "attempt_number", "time_to_complete_seconds", "stars_earned",
    "boosters_purchased_mid_level",
    "transaction_id", "product_id", "price_usd", "price_local_currency", "local_currency_code",
    "is_first_purchase", "discount_percentage",
    "ad_network", "ad_format", "completed", "reward_granted", "reward_value", "revenue_usd",
    "currency_before", "currency_after",
)

# Compared last, when two copies agree on everything above.
FINAL_TIE_COLUMNS = ("purchase_context", "powerup_id", "powerup_cost_coins", "outcome_after_use")

# Partition layout of the written event table.
EVENT_PARTITION_COLUMNS = ("event_date", "event_type")

# Text columns of the landing form that the staged table types differently.
LANDING_TEXT_TIME_COLUMNS = ("event_timestamp", "ingestion_timestamp")
LANDING_DAY_COLUMN = "landing_date"


# Column order of the landing form, as producers write it.
LANDING_COLUMNS = (
    "event_id", "event_type", "user_id", "session_id", "event_timestamp",
    "ingestion_timestamp", "device_type", "platform", "country_code", "app_version",
    "os_version", "segment_id", "ab_test_group",
    "session_number", "days_since_install", "days_since_last_session", "acquisition_source",
    "acquisition_campaign_id", "player_level", "in_game_currency_balance", "lifetime_spend_usd",
    "is_payer", "install_date", "connection_type",
    "level_id", "level_number", "attempt_number", "stars_earned", "time_to_complete_seconds",
    "score", "boosters_used", "boosters_purchased_mid_level", "coins_earned", "xp_earned",
    "player_level_before", "player_level_after", "difficulty_modifier",
    "transaction_id", "product_id", "product_name", "product_category", "price_usd",
    "local_currency_code", "price_local_currency", "payment_method", "is_first_purchase",
    "purchase_context", "discount_applied", "discount_percentage", "promo_id",
    "in_game_currency_before", "in_game_currency_after", "lifetime_purchase_count",
    "powerup_id", "powerup_name", "powerup_source", "powerup_cost_coins",
    "level_attempt_number", "used_at_seconds", "outcome_after_use", "inventory_before",
    "inventory_after", "is_ab_test_powerup",
    "ad_id", "ad_network", "ad_format", "ad_duration_seconds", "watch_duration_seconds",
    "completed", "reward_granted", "reward_type", "reward_value", "currency_before",
    "currency_after", "is_opted_in", "placement_context", "revenue_usd",
    LANDING_DAY_COLUMN,
)


def landing_type(name: str) -> T.DataType:
    """Type of a column in the landing form (before typing)."""
    if name == LANDING_DAY_COLUMN:
        return T.StringType()
    if name in LANDING_TEXT_TIME_COLUMNS or name == "install_date":
        return T.StringType()
    if name in INT_COLUMNS:
        return T.DoubleType()
    return EVENT_SCHEMA[name].dataType


# The landing form: the staged columns minus event_date, plus the landing day folder.
LANDING_SCHEMA = T.StructType([T.StructField(n, landing_type(n)) for n in LANDING_COLUMNS])
