"""Find licence notices with ordered signature rules."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import cache
from importlib.resources import files
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from vaultloom.llm.frames import apply_text_udf, make_text_udf
from vaultloom.llm.words import ALPHANUMERIC, TokenizedTexts

# Label for false-positive rules. Their matches suppress overlapping ones and are never reported.
NO_LICENSE = "-"

_INTEGER_FIELDS = ("first_word", "end_word", "start", "end", "priority")
_DETECTION_TYPE = pa.struct(
    {
        **dict.fromkeys(_INTEGER_FIELDS, pa.int32()),
        "label": pa.string(),
        "base": pa.bool_(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "detections": pa.list_(_DETECTION_TYPE)}
)


class Rule(NamedTuple):
    """A licence detection rule.

    Attributes:
        label: The licence that a match identifies.
        priority: The confidence of a match, from 0 to 100.
        keywords: A prefilter; the pattern runs only on texts containing one of these words.
        pattern: A regular expression over whole, normalised words separated by single spaces.
        base: Whether matches are always reported, regardless of overlaps.
    """

    label: str
    priority: int
    keywords: tuple[str, ...]
    pattern: str
    base: bool = False


class Match(NamedTuple):
    """A half-open word range, the rule it matched, and that rule's index in the rule list (``place``)."""

    first_word: int
    end_word: int
    place: int
    rule: Rule


BASE_RULES = (
    Rule("cc-by", 50, ("cc",), "cc by", base=True),
    Rule("gpl", 50, ("general",), "general public license", base=True),
    Rule("reserved", 50, ("reserved",), "all rights reserved", base=True),
)


def parse_rules(text: str) -> list[Rule]:
    """Parse lines of label, priority, comma-separated keywords and pattern. ``#`` starts a comment line."""
    lines = (
        line.split(maxsplit=3)
        for line in text.splitlines()
        if line.strip() and not line.startswith("#")
    )
    return [
        Rule(label, int(priority), tuple(keywords.split(",")), pattern)
        for label, priority, keywords, pattern in lines
    ]


def default_rules() -> list[Rule]:
    """Return the base rules followed by the rules in ``license_rules.txt``."""
    return [
        *BASE_RULES,
        *parse_rules(
            (files(__package__) / "license_rules.txt").read_text(encoding="utf-8")
        ),
    ]


def scan_licenses(docs: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the ordered ``detections`` for each row, without a shuffle.

    Text is tokenised into words of ASCII alphanumerics and non-ASCII characters, with A-Z lowercased.
    A detection is a match retained by :func:`resolve_overlaps`. It has word offsets
    ``[first_word, end_word)``, UTF-8 byte offsets ``[start, end)`` into the original text, and its
    rule's ``priority``, ``label`` and ``base``. Null text has no words. Each row is scanned
    independently, including duplicates and rows with a null ``doc_id``.
    """
    rules = default_rules() if rules is None else list(rules)
    return apply_text_udf(
        docs,
        make_text_udf(
            lambda: _build_scanner(rules), from_arrow_type(_SCAN_RESULT_TYPE)
        ),
    )


def resolve_overlaps(matches: Iterable[Match], word_count: int) -> list[Match]:
    """Resolve overlaps and return the remaining matches sorted by position.

    A match contained in a longer one of equal or higher priority is dropped. The rest are selected
    greedily by highest priority, then longest span, then rule order, skipping any that overlap an
    already selected match. Base matches are exempt: they are never suppressed and never suppress others.
    """
    selected, candidates = [], []
    max_end_by_priority: dict[int, int] = {}
    for match in sorted(
        matches, key=lambda m: (m.first_word, -m.end_word, -m.rule.priority, m.place)
    ):
        if match.rule.base:
            selected.append(match)
        elif all(
            end < match.end_word
            for priority, end in max_end_by_priority.items()
            if priority >= match.rule.priority
        ):
            max_end_by_priority[match.rule.priority] = match.end_word
            candidates.append(match)
    covered_mask = np.zeros(word_count, bool)
    for match in sorted(
        candidates, key=lambda m: (-m.rule.priority, m.first_word - m.end_word, m.place)
    ):
        span_mask = covered_mask[match.first_word : match.end_word]
        if not span_mask.any():
            span_mask[:] = True
            selected.append(match)
    return sorted(match for match in selected if match.rule.label != NO_LICENSE)


def _build_scanner(rules: Sequence[Rule]) -> Callable[[pa.Array], pa.Array]:
    rules_by_keyword = defaultdict(list)
    for rule_idx, rule in enumerate(rules):
        for keyword in rule.keywords:
            rules_by_keyword[keyword.encode()].append(rule_idx)
    keywords = pa.array(rules_by_keyword, pa.binary())
    keyword_rule_indices = list(rules_by_keyword.values())

    @cache
    def compile_pattern(rule_idx: int) -> re.Pattern[bytes]:
        # Use a lookahead to also find overlapping matches of the same rule.
        return re.compile(f" (?=({rules[rule_idx].pattern}) )".encode())

    def detect(
        words: TokenizedTexts, text_idx: int, rule_indices: Iterable[int]
    ) -> list[tuple]:
        padded_text = words.spaced(text_idx)
        space_offsets = words.spaces(text_idx)
        matches = (
            Match(
                *space_offsets.searchsorted(
                    [regex_match.start(), regex_match.end(1)]
                ).tolist(),
                rule_idx,
                rules[rule_idx],
            )
            for rule_idx in rule_indices
            for regex_match in compile_pattern(rule_idx).finditer(padded_text)
        )
        return [
            (
                first_word,
                end_word,
                *words.byte_span(text_idx, first_word, end_word),
                rule.priority,
                rule.label,
                rule.base,
            )
            for first_word, end_word, _, rule in resolve_overlaps(
                matches, len(space_offsets)
            )
        ]

    def scan(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts, ALPHANUMERIC, lower=True)
        keyword_indices = pc.index_in(words.values, keywords).fill_null(-1).to_numpy()
        hits = np.flatnonzero(keyword_indices >= 0)
        candidate_rules = defaultdict(set)
        for text_idx, keyword_idx in set(
            zip(
                (words.offsets.searchsorted(hits, "right") - 1).tolist(),
                keyword_indices[hits].tolist(),
            )
        ):
            candidate_rules[text_idx].update(keyword_rule_indices[keyword_idx])
        detections = {
            text_idx: detect(words, text_idx, rule_indices)
            for text_idx, rule_indices in candidate_rules.items()
        }
        return pa.array(
            [
                (count, detections.get(text_idx, []))
                for text_idx, count in enumerate(words.counts.tolist())
            ],
            _SCAN_RESULT_TYPE,
        )

    return scan
