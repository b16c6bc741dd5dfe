"""Normalize chat data to canonical turns and format them as training text with a loss mask."""

from gatebook.llm.chat.layouts import (
    LAYOUTS,
    Each,
    Layout,
    Turn,
    canonical_turns,
    gather_by_length,
    gather_turns,
    layout_census,
)
from gatebook.llm.chat.template import audit_formatted, format_turns, parse_formatted

__all__ = [
    "LAYOUTS",
    "Each",
    "Layout",
    "Turn",
    "audit_formatted",
    "canonical_turns",
    "format_turns",
    "gather_by_length",
    "gather_turns",
    "layout_census",
    "parse_formatted",
]
