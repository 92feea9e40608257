"""Column names, types and roles for the survey data."""

from __future__ import annotations

from collections.abc import Mapping

TRAIN = "train"
TEST = "test"
SPLITS = (TRAIN, TEST)

ID = "id"
TARGET = "satisfied"

# Maps cleaned to raw column names for the 14 ratings, in table order.
RATING_SOURCES = {
    "wifi_service": "inflight_wifi_service",
    "convenient_time": "departure_arrival_time_convenient",
    "online_booking_ease": "ease_of_online_booking",
    "gate_location": "gate_location",
    "food_drink": "food_and_drink",
    "online_boarding": "online_boarding",
    "seat_comfort": "seat_comfort",
    "inflight_entertainment": "inflight_entertainment",
    "onboard_service": "on_board_service",
    "leg_room": "leg_room_service",
    "baggage_handling": "baggage_handling",
    "checkin_service": "checkin_service",
    "inflight_service": "inflight_service",
    "cleanliness": "cleanliness",
}
RATINGS = tuple(RATING_SOURCES)
RATING_SCALE = range(6)
SKIPPED_RATING = 0
NEUTRAL_RATING = 3

CABIN_RATINGS = ("seat_comfort", "inflight_entertainment", "leg_room", "cleanliness")
SERVICE_RATINGS = (
    "baggage_handling",
    "inflight_service",
    "checkin_service",
    "onboard_service",
)

DELAYS = ("departure_delay", "arrival_delay")
MEASUREMENTS = ("age", "flight_distance", *DELAYS)
NUMERIC_FEATURES = (*MEASUREMENTS, *RATINGS)
CATEGORICAL_FEATURES = ("gender", "is_loyal_customer", "is_personal_travel", "class")

RAW_DEPARTURE_DELAY = "departure_delay_in_minutes"
RAW_ARRIVAL_DELAY = "arrival_delay_in_minutes"

RAW_TYPES = {
    ID: "bigint",
    "gender": "string",
    "customer_type": "string",
    "age": "bigint",
    "type_of_travel": "string",
    "travel_class": "string",
    "flight_distance": "bigint",
    **dict.fromkeys(RATING_SOURCES.values(), "bigint"),
    RAW_DEPARTURE_DELAY: "bigint",
    RAW_ARRIVAL_DELAY: "double",
    "satisfaction": "string",
}
RAW_TEXT_COLUMNS = tuple(name for name, dtype in RAW_TYPES.items() if dtype == "string")

# Feed timestamps are timezone-naive UTC, so days and months never depend on the session time zone.
FEED_TYPES = {
    "delivery_id": "bigint",
    "received_at": "timestamp_ntz",
    "submitted_at": "timestamp_ntz",
    **RAW_TYPES,
}

# One row per tree of a saved model. Leaf nodes set only leaf_value; split nodes set the rest.
TREE_TYPES = {
    "tree_id": "bigint",
    "model_version": "string",
    "tree_no": "int",
    "nodes": (
        "array<struct<feature: string, threshold: double, null_left: boolean, "
        "left_node: int, right_node: int, leaf_value: double>>"
    ),
}

# Types of all columns that can appear in a cleaned or feature view.
VIEW_TYPES = {
    **dict.fromkeys((ID, TARGET, *NUMERIC_FEATURES), "bigint"),
    **dict.fromkeys(
        ("is_loyal_customer", "is_personal_travel", "is_business_class"), "bigint"
    ),
    **dict.fromkeys(("gender", "class"), "string"),
    **dict.fromkeys(("cabin_rating", "service_rating"), "double"),
}


def to_ddl(types: Mapping[str, str]) -> str:
    """Convert a name-to-type mapping to a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in types.items())
