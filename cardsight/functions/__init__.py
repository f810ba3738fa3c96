"""Column expressions: geometry, time arithmetic, identifiers. All run JVM-side."""

from cardsight.functions.geo import haversine_angle, to_radians
from cardsight.functions.timecols import (
    days_between, years_between, interval_days, year_month, to_epoch_millis,
    from_epoch_millis, timestamp_text, parse_timestamp_text, parse_card_expiry,
)
from cardsight.functions.ids import transaction_id

__all__ = [
    "haversine_angle", "to_radians", "days_between", "years_between", "interval_days",
    "year_month", "to_epoch_millis", "from_epoch_millis", "timestamp_text",
    "parse_timestamp_text", "parse_card_expiry", "transaction_id",
]
