"""Row validity of landed events.

A landed row is loadable when it has an event id, a user id and a session id, an event type
that is exactly one of the five known types (so ``Purchase_Made`` or ``session_start `` with a
trailing blank are rejected), and an event time that is a real UTC instant in the landing
layout. The first failing rule names the rejection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from questlog.functions.timeparse import is_utc_instant_text
from questlog.schema import EVENT_TYPES


def valid_raw_row() -> Column:
    """Never-NULL predicate: the landed row can be loaded."""
    return (
        F.col("event_id").isNotNull()
        & F.col("user_id").isNotNull()
        & F.col("session_id").isNotNull()
        & F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False))
        & is_utc_instant_text("event_timestamp")
    )


def rejection_reason() -> Column:
    """The first rule the row breaks, or NULL for a valid row."""
    return (
        F.when(F.col("event_id").isNull(), F.lit("missing_event_id"))
        .when(F.col("user_id").isNull(), F.lit("missing_user_id"))
        .when(F.col("session_id").isNull(), F.lit("missing_session_id"))
        .when(~F.coalesce(F.col("event_type").isin(*EVENT_TYPES), F.lit(False)),
              F.lit("bad_event_type"))
        .when(~is_utc_instant_text("event_timestamp"), F.lit("bad_event_timestamp"))
    )
