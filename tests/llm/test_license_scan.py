"""Tests for license detection by diagonal voting: exact phrase matches and fuzzy notice matches."""

import random
import re

import pytest

from tenderlake.llm.license_scan import find_licenses
from tenderlake.llm.license_templates import TEMPLATES, Template
from tenderlake.llm.queries import license_labels
from tests.compare import assert_rows, to_tuples
from tests.llm.corpus import make_documents_df, generate_text

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
[BSD] = [
    template.text
    for template in TEMPLATES
    if template.text.startswith("Redistribution")
]


def reference_license_scan(text):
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
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_phrase_scan_matches_naive_search(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        *PHRASES,
        "CC-BY",
        "cc",
        "by",
        "all",
        "rights",
        "É",
        "public_license",
        "\n",
    ]
    texts = [
        None,
        "",
        "!",
        "cc",
        "cc by",
        "cc byé",
        "GENERAL PUBLİC LICENSE",
        "All rights reserved. " * 3000,
    ]
    texts += [" ".join(rng.choices(fragments, k=size)) for size in range(40)] + [
        generate_text(1, 100_000) + " cc by"
    ]
    rows = [*enumerate(texts), (4, "cc by"), (4, "cc by cc by"), (None, "cc by")]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    result = license_labels(spark, str(tmp_path)).drop("labels", "score")
    assert_rows(
        result, [(doc_id, *reference_license_scan(text)) for doc_id, text in rows]
    )


def test_notice_matching_tolerates_small_edits_but_requires_license_name(spark):
    edited_bsd = BSD.replace("source and", "source code and").replace(
        "permitted", "hereby allowed"
    )
    bsd_parts = BSD.split(" ", 10)
    cases = {
        f"one two {BSD} three": [(2, 23, "bsd", 1.0)],
        f"one two {edited_bsd}": [(2, 25, "bsd", 18 / 21)],
        BSD.replace("with or without", "without"): [(0, 19, "bsd", 19 / 21)],
        f"{BSD} {BSD}": [(0, 21, "bsd", 1.0), (21, 42, "bsd", 1.0)],
        " ".join([bsd_parts[-1], *bsd_parts[:-1]]): [],
        "Licensed under the Apache Software License, Version 2.0": [
            (0, 9, "apache-2.0", 7 / 8)
        ],
        "Licensed under the Acme License, Version 2.0": [],
        "Released under the MIT License.": [(1, 5, "mit", 1.0)],
        "a picnic under the MIT dome": [],
        "Licensed under CC BY-NC 4.0.": [(0, 7, "cc-by-nc", 1.0)],
        "licensed under the GNU Lesser General Public License": [(0, 8, "lgpl", 1.0)],
    }
    result = find_licenses(make_documents_df(spark, enumerate(cases)), keep=["text"])
    notices = {
        text: [
            (span["start"], span["end"], span["label"], span["score"])
            for span in spans
            if not span["base"]
        ]
        for text, _, spans in to_tuples(result)
    }
    assert notices == cases


def test_empty_input_returns_no_rows_and_template_without_words_raises(spark):
    assert find_licenses(make_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="at least one word"):
        find_licenses(make_documents_df(spark, []), [Template("none", "...")])
