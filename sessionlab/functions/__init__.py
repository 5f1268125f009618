"""Column expressions: the log grammar, instants, URLs, agents and numbers.

All are built from Spark's own functions, so they run inside whole-stage
code generation with no Python in the data path.
"""

from sessionlab.functions.agents import AGENT_FAMILIES, ua_family
from sessionlab.functions.grammar import (
    LOG_FIELDS,
    LOG_LINE_PATTERN,
    field_from_parts,
    is_well_formed,
    split_parts,
    token,
    with_fields,
)
from sessionlab.functions.numbers import to_double, to_int, to_long
from sessionlab.functions.times import (
    ISO_INSTANT_FORMAT,
    as_instant,
    epoch_seconds,
    epoch_seconds_of_text,
    parse_instant,
)
from sessionlab.functions.urls import (
    STATIC_SUFFIXES,
    is_static_asset,
    request_target,
    request_url,
    without_query,
)

__all__ = [
    "AGENT_FAMILIES",
    "ISO_INSTANT_FORMAT",
    "LOG_FIELDS",
    "LOG_LINE_PATTERN",
    "STATIC_SUFFIXES",
    "as_instant",
    "epoch_seconds",
    "epoch_seconds_of_text",
    "is_static_asset",
    "is_well_formed",
    "parse_instant",
    "request_target",
    "request_url",
    "split_parts",
    "token",
    "with_fields",
    "field_from_parts",
    "to_double",
    "to_int",
    "to_long",
    "ua_family",
    "without_query",
]
