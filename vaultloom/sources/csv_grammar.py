"""Shared grammar for CSV records and cells, as regexes that behave the same in Java and Python.

A quote opens a quoted section only at the start of a cell or directly after another quoted section,
which is how doubled quotes are parsed. Quotes elsewhere and unclosed quotes are literal text.
All quantifiers are possessive, so long cells cannot overflow the stack.
"""

from __future__ import annotations


def escaped(text: str) -> str:
    """Escape ``text`` for literal matching in a regex, including inside a character class."""
    return "".join(rf"\x{ord(char):02x}" if char.isascii() else char for char in text)


def record_pattern(column_sep: str, row_sep: str, closed: bool = False) -> str:
    """Build a regex for a record without its row separator. With ``closed``, all quotes must be closed."""
    lookahead = '(?!")' if closed else ""
    cell = rf'(?:"[^"]*+")*+{lookahead}{_until_separator_pattern(column_sep, row_sep)}'
    return f"{cell}(?:{escaped(column_sep)}{cell})*+"


def cell_pattern(column_sep: str) -> str:
    """Build a regex that matches a separator and captures the next cell, including its quotes."""
    sep = escaped(column_sep)
    return rf'{sep}((?:"[^"]*+")++|{_until_separator_pattern(column_sep)})(?={sep}|(?![\s\S]))'


def _until_separator_pattern(*separators: str) -> str:
    first_chars = escaped("".join(sep[0] for sep in separators))
    if all(len(sep) == 1 for sep in separators):
        return f"[^{first_chars}]*+"
    return f"(?:[^{first_chars}]++|(?!{'|'.join(map(escaped, separators))})[{first_chars}])*+"
