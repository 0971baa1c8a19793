"""Test licence detection on notice wordings unseen in training. Copyright holders are fictional."""

import math
import re
from dataclasses import replace
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from storepulse.llm import queries
from storepulse.llm.licenses.comparison import best_template, normal_form
from storepulse.llm.licenses.examples import generate_labelled_paragraphs
from storepulse.llm.licenses.paragraphs import split_paragraphs
from storepulse.llm.licenses.scanner import CLASSES, LicenseScanner
from storepulse.llm.licenses.templates import FAMILIES
from tests.llm import by_hand
from tests.llm.made_up import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
)
from tests.support.compare import assert_same_rows, read_table, records, to_tuples

NOTICES = {
    "Our toolkit is open source and distributed under the MIT licence.": ["mit"],
    "// SPDX-License-Identifier: Apache-2.0": ["apache"],
    "# This library is free software; you can redistribute it under the\n"
    "# terms of the GNU Lesser General Public License, version 2.1.": ["lgpl"],
    "The server code is released under the GNU Affero General Public License.": [
        "agpl"
    ],
    "Text is available under the Creative Commons Attribution-ShareAlike License.": [
        "cc-by-sa"
    ],
    "Photos licensed under CC BY 4.0.\nMaps licensed under CC BY-NC-ND 4.0.": [
        "cc-by",
        "cc-by-nc",
    ],
    " * Redistribution and use in source and binary forms, with or without\n"
    " * modification, are permitted provided that these conditions are met:": ["bsd"],
    "© 2020 Vilaseca Hermanos. ALL RIGHTS RESERVED.": ["proprietary"],
    f"{LONG_TEXT}\nReleased under the GNU GPL.": ["gpl"],
    "MIT released a report on the general public.": [],
    "My fishing license ran out, and all the seats were reserved.": [],
    "// Copyright 2009 The Vilaseca Authors. All rights reserved.\n"
    "// Use of this source code is governed by a BSD-style\n"
    "// license that can be found in the LICENSE file.": ["bsd"],
    "This file is not licensed under the MIT License.": [],
    "These fonts aren't distributed under the terms of the GNU GPL.": [],
    "Do not edit. Licensed under the Apache License, Version 2.0.": ["apache"],
    "She did her doctorate under MIT professor Lee.": [],
    "You may copy it under the terms of the\nGNU General Public License.": ["gpl"],
    "The plugin is made available under the terms of the Eclipse Public License v1.0.": [],
    "Many argue that the GNU General Public License is too strict.": [],
    "All rights reserved.\nUnauthorized copying of this file via any medium is strictly "
    "prohibited.\nThe icons are published under CC0.": ["proprietary", "public-domain"],
}

# Full licence texts shipped with Debian-based systems, and their expected families.
FULL_TEXTS = Path("/usr/share/common-licenses")
FAMILY_OF_FULL_TEXT = {
    "Apache-2.0": ["apache"],
    "Artistic": [],
    "BSD": ["bsd"],
    "CC0-1.0": ["public-domain"],
    **dict.fromkeys(["GFDL-1.2", "GFDL-1.3"], []),
    **dict.fromkeys(["GPL-1", "GPL-2", "GPL-3"], ["gpl"]),
    **dict.fromkeys(["LGPL-2", "LGPL-2.1", "LGPL-3"], ["lgpl"]),
    **dict.fromkeys(["MPL-1.1", "MPL-2.0"], ["mpl"]),
}


@pytest.fixture(scope="module")
def scanner(spark):
    background_rows = [(n, generate_text(n, 40)) for n in range(100, 400)]
    rows = [*EDGE_CASE_ROWS, *background_rows, (20, "All rights reserved.")]
    return LicenseScanner.fit(make_documents_df(spark, rows))


def test_split_paragraphs_is_lossless():
    texts = ["", "One\n # wraps.\nTwo\n\nthree", "four\n", ""]
    paragraphs, offsets = split_paragraphs(pa.array(texts))
    assert paragraphs.to_pylist() == [
        "One\n # wraps.\n",
        "Two\n",
        "\n",
        "three",
        "four\n",
    ]
    assert offsets.tolist() == [0, 0, 4, 5, 5]


def test_detects_notices_among_edge_case_rows(spark, scanner):
    rows = [*EDGE_CASE_ROWS, *enumerate(NOTICES, start=20), (None, next(iter(NOTICES)))]
    result_df = scanner.scan(make_documents_df(spark, rows)).select(
        "doc_id", "licenses"
    )
    assert_same_rows(
        to_tuples(result_df), [(doc_id, NOTICES.get(text, [])) for doc_id, text in rows]
    )


@pytest.mark.skipif(
    not FULL_TEXTS.is_dir(), reason="this system ships no licence texts"
)
def test_full_license_text_matches_only_its_own_family(spark, scanner):
    names = [name for name in FAMILY_OF_FULL_TEXT if (FULL_TEXTS / name).exists()]
    docs = make_documents_df(
        spark, [(n, (FULL_TEXTS / name).read_text()) for n, name in enumerate(names)]
    )
    actual = {
        names[row["doc_id"]]: row["licenses"] for row in records(scanner.scan(docs))
    }
    assert actual == {name: FAMILY_OF_FULL_TEXT[name] for name in names}


def test_template_match_requires_full_text_in_order():
    template = FAMILIES["mit"].wording[0]
    words = template.split()
    assert best_template(f"Hello. {template}, friend.", "mit") == (1, template)
    assert best_template(" ".join(words[:14]), "mit")[0] < 0.6
    assert best_template(" ".join(words[14:] + words[:14]), "mit")[0] < 0.6
    assert (
        best_template(
            "under the terms of the GNU Lesser General Public License", "gpl"
        )[0]
        == 0
    )


def reference_findings(scanner, text):
    """Yield expected findings using unvectorized splitting, scoring and template matching."""
    paragraphs, prev_line = [], ""
    for line in re.findall(r"[^\n]*\n|[^\n]+", text):
        starts_lowercase = line.lstrip(" \t#*/;%-")[:1].islower()
        is_continuation = starts_lowercase or (
            len(prev_line) <= 132 and not re.search(r"[.!?][\W_]*$", prev_line)
        )
        should_merge = (
            by_hand.plain_words(prev_line)
            and by_hand.plain_words(line)
            and is_continuation
        )
        paragraphs.append(paragraphs.pop() + line if should_merge else line)
        prev_line = line

    vocab = scanner.ngrams.words.to_pylist()
    bigrams = (divmod(code, len(vocab) + 1) for code in scanner.ngrams.pairs)
    weights = dict(
        zip(vocab + [(vocab[a - 1], vocab[b - 1]) for a, b in bigrams], scanner.weights)
    )
    for paragraph in paragraphs:
        words = by_hand.plain_words(paragraph.replace("icence", "icense"))
        logits = scanner.intercepts + sum(
            weights.get(f, 0) for f in {*words, *pairwise(words)}
        )
        if best_class := logits.argmax():
            normalized, templates = (
                normal_form(paragraph),
                FAMILIES[CLASSES[best_class]].templates(),
            )
            similarities = [
                1
                - by_hand.substring_edit_distance(template, normalized) / len(template)
                for template in map(normal_form, templates)
                if all(word in normalized for word in template if word.startswith("<"))
            ]
            probability = 1 / sum(
                math.exp(logit - logits[best_class]) for logit in logits
            )
            yield paragraph.rstrip(), CLASSES[best_class], probability, max(
                similarities, default=0
            )


def test_findings_match_reference(spark, scanner, small_folder):
    texts = [*NOTICES, *(doc["text"] for doc in read_table(small_folder, "documents"))]
    for row in records(scanner.scan(make_documents_df(spark, list(enumerate(texts))))):
        text, fields = texts[row["doc_id"]], ("family", "probability", "similarity")
        actual = [
            (text[f["start"] : f["end"]], *map(f.get, fields)) for f in row["findings"]
        ]
        assert actual == list(map(pytest.approx, reference_findings(scanner, text)))


def test_class_tie_resolves_to_unknown(spark, scanner):
    uniform_scanner = replace(
        scanner, weights=0 * scanner.weights, intercepts=0 * scanner.intercepts
    )
    docs = make_documents_df(spark, [(1, "Released under the MIT License.")])
    assert to_tuples(uniform_scanner.scan(docs)) == [(1, [], [])]


def test_prediction_without_template_match_is_unconfirmed(spark, scanner):
    text = "Él 😀.\nRights reserved, all of them.  \nReleased under the MIT License."
    (row,) = records(scanner.scan(make_documents_df(spark, [(1, text)])))
    actual = [
        (text[f["start"] : f["end"]], f["family"], f["confirmed"])
        for f in row["findings"]
    ]
    assert actual == [
        ("Rights reserved, all of them.", "proprietary", False),
        ("Released under the MIT License.", "mit", True),
    ]
    assert row["licenses"] == ["mit"]


def test_probabilities_are_calibrated_on_held_out_paragraphs(scanner):
    background_texts = [generate_text(n, 40) for n in range(500, 800)]
    paragraphs, labels = zip(
        *generate_labelled_paragraphs(background_texts, per_family=60, seed=1)
    )
    probabilities = scanner.probabilities(pa.array(paragraphs))
    is_correct = probabilities.argmax(axis=1) == [
        CLASSES.index(label) for label in labels
    ]
    assert is_correct.mean() > 0.97
    assert probabilities.max(axis=1).mean() == pytest.approx(
        is_correct.mean(), abs=0.05
    )
    assert probabilities[:, 0].mean() == pytest.approx(
        np.isin(labels, CLASSES[0]).mean(), abs=0.02
    )


def test_empty_input(no_documents):
    assert to_tuples(LicenseScanner.fit(no_documents).scan(no_documents)) == []


def test_license_findings_query_on_sample_documents(spark, medium_folder):
    family_by_phrase = {
        "Apache License": "apache",
        "CC BY-NC": "cc-by-nc",
        "GNU General Public": "gpl",
        "MIT License": "mit",
        "All rights reserved": "proprietary",
    }
    expected = [
        (
            doc["doc_id"],
            [
                family
                for phrase, family in family_by_phrase.items()
                if phrase in doc["text"]
            ],
        )
        for doc in read_table(medium_folder, "documents")
    ]
    result_df = queries.license_findings(spark, medium_folder).select(
        "doc_id", "licenses"
    )
    assert_same_rows(to_tuples(result_df), expected)
