"""Column builders: scalar derivations that stay inside Spark's generated code."""

from dashgov.functions.links import app_link, apply_visual_height, pinned_label
from dashgov.functions.text import (
    display_name,
    embed_host,
    embed_scheme_is_insecure,
    environment_tag,
    name_key,
    normalise_tag,
    strip_whitespace,
)
from dashgov.functions.time import day_month_year_label, parse_iso_timestamp, whole_days_between

__all__ = [
    "app_link",
    "apply_visual_height",
    "pinned_label",
    "display_name",
    "embed_host",
    "embed_scheme_is_insecure",
    "environment_tag",
    "name_key",
    "normalise_tag",
    "strip_whitespace",
    "day_month_year_label",
    "parse_iso_timestamp",
    "whole_days_between",
]
