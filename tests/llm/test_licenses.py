"""The license notices in these tests are synthetic and do not grant any license."""

import re
from itertools import product
from re import _parser

from tests.llm.corpus import to_multiset, documents, make_edge_case_rows, stored
from vaultloom.llm.licenses import (
    Match,
    Rule,
    default_rules,
    resolve_overlaps,
    scan_licenses,
)
from vaultloom.llm.queries import license_scan

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
NOTICES = {
    "Released under the MIT License.": {"mit"},
    "// SPDX-License-Identifier: GPL-3.0-or-later": {"gpl-3.0-or-later"},
    "Licensed under the Apache License, Version 2.0.": {"apache-2.0"},
    "the GNU Lesser General Public License v2.1": {"gpl", "lgpl-2.1"},
    "Licensed under CC BY-NC-SA 4.0": {"cc-by", "cc-by-nc-sa"},
    "see https://creativecommons.org/licenses/by-nd/4.0/": {"cc-by-nd"},
    "Dual: BSD 3-Clause or MPL-2.0": {"bsd-3-clause", "mpl-2.0"},
    "© 2020 Beispiel. Alle Rechte vorbehalten.": {"copyright", "reserved"},
    "Tous droits réservés": {"reserved"},
    "This file is not licensed under the MIT license": set(),
    "submit license, or permit licenses": set(),
}


def reference_license_matches(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def expand_pattern(parsed_pattern):
    """Return example strings that match a parsed regex.

    Cover every alternative. Expand each repetition to its minimum count, and also once if it is optional.
    """

    def expand_node(opcode, value):
        match str(opcode):
            case "LITERAL":
                return [chr(value)]
            case "RANGE":
                return [chr(value[0])]
            case "CATEGORY":
                return ["7"]
            case "IN":
                return [text for node in value for text in expand_node(*node)]
            case "BRANCH":
                return [text for branch in value[1] for text in expand_pattern(branch)]
        min_count, _, subpattern = value
        return {
            text * count
            for text in expand_pattern(subpattern)
            for count in (min_count, max(min_count, 1))
        }

    return [
        "".join(parts)
        for parts in product(*(expand_node(*node) for node in parsed_pattern))
    ]


def test_keyword_prefilter_has_no_false_negatives():
    assert len(default_rules()) > 250
    for rule in default_rules():
        for text in expand_pattern(_parser.parse(rule.pattern)):
            assert re.fullmatch(rule.pattern, text) and set(text.split(" ")) & set(
                rule.keywords
            ), (rule, text)


def test_notices_get_their_most_specific_labels(spark):
    results = (
        scan_licenses(documents(spark, enumerate(NOTICES)))
        .selectExpr("doc_id", "detections.label")
        .collect()
    )
    assert {list(NOTICES)[doc_id]: set(labels) for doc_id, labels in results} == NOTICES


def test_resolves_overlaps_by_containment_priority_and_order():
    def resolve_labels(*match_specs):
        matches = [
            Match(*span, i, Rule(label, priority, (), ""))
            for i, (label, priority, *span) in enumerate(match_specs)
        ]
        return [match.rule.label for match in resolve_overlaps(matches, 10)]

    assert resolve_labels(
        ("inner", 70, 1, 3), ("outer", 70, 0, 5), ("apart", 10, 5, 6)
    ) == ["outer", "apart"]
    assert resolve_labels(("inner", 90, 1, 3), ("outer", 70, 0, 5)) == ["inner"]
    assert resolve_labels(
        ("first", 70, 1, 3), ("second", 70, 0, 2), ("same", 70, 1, 3)
    ) == ["first"]
    assert (
        resolve_labels(("-", 99, 0, 2), ("denied", 80, 1, 6), ("inside", 70, 3, 5))
        == []
    )


def test_detection_offsets_refer_to_original_text(spark):
    text = "Für alle: the  MIT\nLicense!"
    ((detection,),) = (
        scan_licenses(documents(spark, [(1, text)])).select("detections").first()
    )
    assert text.encode()[detection.start : detection.end] == b"MIT\nLicense"
    assert scan_licenses(documents(spark, [])).collect() == []


def test_base_phrases_are_always_reported(spark, data_dir, tmp_path):
    rows = make_edge_case_rows(
        *NOTICES,
        "CC-BY cc_by cc by; All\nRights... reserved",
        "acc by, general public licenses",
    )
    rows += stored(data_dir, "documents", "doc_id", "text")
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    results = license_scan(spark, str(tmp_path)).collect()
    assert to_multiset(row[:6] for row in results) == to_multiset(
        reference_license_matches(*row) for row in rows
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in results
    )
    assert all(0 < row.score <= 1 if row.labels else row.score == 0 for row in results)
