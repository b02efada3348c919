"""Column expressions shared by the operators."""

from tessera.functions.records import (
    ACCEPTED_QUALITY,
    MAC_PATTERN,
    MISSING_READING,
    WEATHER_LAYOUT,
    edge_endpoints,
    edge_fields,
    edge_reject_reason,
    log_fields,
    normalized_mac,
    rank_value,
    weather_observed_at,
    weather_part,
    weather_reading,
    weather_reject_reason,
    weather_station_key,
    weather_valid,
    weather_well_formed,
)
from tessera.functions.text import (
    TOKEN_SEPARATORS,
    field,
    field_count,
    parent_dir,
    positive_bigint,
    split_fields,
    tokens,
)

__all__ = [
    "ACCEPTED_QUALITY",
    "MAC_PATTERN",
    "MISSING_READING",
    "TOKEN_SEPARATORS",
    "WEATHER_LAYOUT",
    "edge_endpoints",
    "edge_fields",
    "edge_reject_reason",
    "field",
    "field_count",
    "log_fields",
    "normalized_mac",
    "parent_dir",
    "positive_bigint",
    "rank_value",
    "split_fields",
    "tokens",
    "weather_observed_at",
    "weather_part",
    "weather_reading",
    "weather_reject_reason",
    "weather_station_key",
    "weather_valid",
    "weather_well_formed",
]
