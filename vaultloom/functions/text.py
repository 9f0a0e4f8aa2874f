"""SQL expressions for validating and normalizing business keys. Only U+0020 counts as a space."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase


def is_filled(cell: str) -> str:
    """Build a predicate that checks a value is not null, empty or all spaces."""
    return f"({cell} IS NOT NULL AND trim({cell}) != '')"


def normalize_ascii_case(expr: str) -> str:
    """Trim spaces and lowercase A to Z, leaving non-ASCII letters unchanged."""
    return f"translate(trim({expr}), '{ascii_uppercase}', '{ascii_lowercase}')"


def normalize_case_and_spaces(expr: str) -> str:
    """Apply :func:`normalize_ascii_case` and collapse consecutive spaces into one."""
    return f"regexp_replace({normalize_ascii_case(expr)}, '  +', ' ')"
