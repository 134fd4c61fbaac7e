"""Column expressions: the number rule, the time rule and trip features."""

from tripstar.functions.features import (
    fare_per_mile,
    is_weekend,
    pickup_day_of_week,
    pickup_hour,
    speed_mph,
    trip_duration_minutes,
    with_trip_features,
)
from tripstar.functions.values import (
    MISSING_TOKENS,
    is_present_text,
    to_number,
    to_wallclock,
)

__all__ = [
    "MISSING_TOKENS",
    "fare_per_mile",
    "is_present_text",
    "is_weekend",
    "pickup_day_of_week",
    "pickup_hour",
    "speed_mph",
    "to_number",
    "to_wallclock",
    "trip_duration_minutes",
    "with_trip_features",
]
