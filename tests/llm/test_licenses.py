"""Tests for the keyword-prefiltered license scan against a brute-force reference. The notices are synthetic."""

import random
import re

import pytest

from casesift.llm.jobs import license_findings
from casesift.llm.license_rules import RULES, Rule
from casesift.llm.licenses import (
    CONTEXT_WORDS,
    WORD_PATTERN,
    extract_keywords,
    build_rule_regex,
    scan_licenses,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, sample_dir, read_table_rows

BASE_LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0": ["apache-2"],
    "CC BY-NC 4.0": ["cc-by-nc"],
    "CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "// SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl-2.1"],
    "the GNU Lesser General Public License as published by the Free Software Foundation; either version 3": [
        "lgpl-3"
    ],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl-3"],
    "See https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
    "Copyright (c) 2031 Example Ltd. All Rights\nReserved.": [
        "all-rights-reserved",
        "copyright",
    ],
    "This is not licensed under the MIT license.": ["denied"],
    "Tous droits réservés. Either GPLv2 or the new BSD license": [
        "all-rights-reserved",
        "bsd-3-clause",
        "gpl-2",
    ],
    "Sie kam mit dem Zug; a driving license; the gnu and the apache; seats reserved": [],
    "thunder the mit licenses, écc by nc, cc by ncé": [],
}


def make_matching_phrase(pattern):
    """Build a phrase matching a rule pattern, using each group's first alternative and every optional part."""
    text = pattern.replace(r"\S+", "word").replace(r"\d", "1")
    text = re.sub(r"\{\d,\d\}|\?", "", re.sub(r"\[(.)[^\]]*\]", r"\1", text)).replace(
        ".", " "
    )
    while "(" in text or "<" in text:
        text = re.sub(r"[(<]([^()<>|]*)[^()<>]*[)>]", r"\1", text)
    return text


def reference_detections(text, rules):
    words = re.findall(WORD_PATTERN, ascii_lower(text))
    detections = []
    for rule_index, rule in enumerate(rules):
        keywords = extract_keywords(rule)
        for pos in [pos for pos, word in enumerate(words) if word in keywords]:
            context = [
                *words[max(0, pos - CONTEXT_WORDS) : pos],
                f"<{words[pos]}>",
                *words[pos + 1 : pos + 1 + CONTEXT_WORDS],
            ]
            if match := re.search(build_rule_regex(rule), " ".join(context)):
                start = pos - match[0].split("<")[0].count(" ")
                detections.append((start, start + match[0].count(" ") + 1, rule_index))
    outermost = [
        d
        for d in detections
        if not any(o[0] <= d[0] and d[1] <= o[1] and o[:2] != d[:2] for o in detections)
    ]
    unsuppressed = [
        d
        for d in outermost
        if not any(
            o[0] < d[1] and d[0] < o[1] and (o[2], o[0]) < (d[2], d[0])
            for o in outermost
        )
    ]
    return sorted(
        (*detection, detection not in unsuppressed) for detection in detections
    )


def run_license_scan(spark, texts, rules=RULES):
    rows = sorted(scan_licenses(make_documents(spark, texts), rules).collect())
    return [
        [(d.start, d.end, d.rule, d.suppressed) for d in row.detections] for row in rows
    ]


def reference_base_findings(doc_id, text):
    words = re.findall(WORD_PATTERN, ascii_lower(text))
    phrases = [
        (phrase.split(), label) for phrase, label in BASE_LICENSE_PHRASES.items()
    ]
    matches = [
        (pos, label)
        for phrase_words, label in phrases
        for pos in range(len(words))
        if words[pos : pos + len(phrase_words)] == phrase_words
    ]
    positions = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def test_detects_most_specific_license_and_ignores_unrelated_text(spark):
    assert_rows_equal(
        scan_licenses(make_documents(spark, NOTICES)).select("text", "licenses"),
        NOTICES.items(),
    )


def test_every_rule_matches_its_generated_phrase(spark):
    assert len(set(RULES)) == len(RULES) > 200
    detections = run_license_scan(
        spark, [make_matching_phrase(rule.pattern) for rule in RULES]
    )
    assert [
        rule
        for rule_index, rule in enumerate(RULES)
        if rule_index not in {d[2] for d in detections[rule_index]}
    ] == []


def test_overlap_resolution_matches_brute_force(spark):
    rng = random.Random(5)
    phrases = [make_matching_phrase(rule.pattern).split() for rule in RULES]
    texts = [
        " ".join(
            " ".join(words[rng.randrange(2) :]) for words in rng.choices(phrases, k=40)
        )
        for _ in range(30)
    ]
    assert run_license_scan(spark, texts) == [
        reference_detections(text, RULES) for text in texts
    ]


def test_containment_takes_precedence_over_rule_priority(spark):
    rules = [
        Rule("made-up", pattern, 1.0)
        for pattern in ("<b> c", "c <d>", "a <b> c", "c <d>")
    ]
    assert run_license_scan(spark, ["a b c d"], rules) == [
        [(0, 3, 2, True), (1, 3, 0, True), (2, 4, 1, False), (2, 4, 3, True)]
    ]


@pytest.mark.parametrize(
    "texts", [[*EDGE_CASE_TEXTS, *NOTICES, "pad " * 50_000 + "cc-by-nc " * 2000], []]
)
def test_counts_base_phrases_in_edge_case_and_duplicate_rows(spark, tmp_path, texts):
    documents_df = with_conflicting_columns(
        make_documents(spark, texts), "n_words", "licenses"
    )
    documents_df.union(documents_df).write.parquet(f"{tmp_path}/documents.parquet")
    findings = license_findings(spark, str(tmp_path)).collect()
    assert sorted(row[:6] for row in findings) == sorted(
        [reference_base_findings(*row) for row in enumerate(texts)] * 2
    )
    for row in findings:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert 0 <= row.score <= 1 and (row.score > 0) == (row.labels != "")
    assert scan_licenses(documents_df).columns[-5:] == [
        "odd.name",
        "n_words",
        "detections",
        "licenses",
        "confidence",
    ]


def test_sample_scan_matches_reference_without_python_udfs_or_shuffle(spark, capsys):
    findings_df = license_findings(spark, sample_dir("sf0.01"))
    expected = [
        reference_base_findings(row["doc_id"], row["text"])
        for row in read_table_rows(sample_dir("sf0.01"), "documents")
    ]
    assert_rows_equal(findings_df.drop("labels", "score"), expected)
    findings_df.explain()
    assert not re.search("EvalPython|InArrow|Exchange", capsys.readouterr().out)
