"""Synthetic labelled paragraphs, generated from licence templates and background text."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from random import Random

from storepulse.llm.licenses.templates import FAMILIES, GRANTING_VERBS, LicenseFamily

UNKNOWN = "unknown"

_PASSAGE_CHARACTERS = 1_000
_SUBJECTS = (
    "",
    "This work",
    "This file",
    "The project",
    "Content",
    "Code",
    "The images",
    "Data",
)
_AUXILIARIES = ("", "", "is", "is", "are", "was", "has been", "is made")
_VERBS = (*GRANTING_VERBS, "licensed", "licensed", "released", "licensed to you")
_CONNECTIVES = ("under", "under the", "under the", "under a", "under the terms of the")
_VERSIONS = (
    "",
    "",
    "",
    "4.0",
    "3.0",
    "2.0",
    "version 2",
    "version 3",
    "4.0 International License",
)
_GRANT_TEMPLATES = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the {}",
    "This Source Code Form is subject to the terms of the {}",
    "You can redistribute it under the terms of the {} as published by the Free Software "
    "Foundation; either version 2 of the License, or (at your option) any later version.",
    "The contents of this file are subject to the {}; you may not use this file except in "
    "compliance with the License.",
    "Use of this source code is governed by the {}",
    "Use of this source code is governed by a {} that can be found in the LICENSE file.",
    "The owner licenses this file to you under the {}",
    "License: {}",
)
_NEGATIONS = (
    "is not",
    "is not",
    "are not",
    "is no longer",
    "was never",
    "isn't",
    "cannot be",
)
# Licences that don't belong to any family in FAMILIES.
_UNLISTED_LICENSES = (
    "GNU Free Documentation License",
    "Eclipse Public License",
    "Artistic License",
    "European Union Public Licence",
    "Boost Software License",
    "SIL Open Font License",
    "Open Database License",
    "zlib License",
)
_COPYRIGHT_LINES = (
    "Copyright (c) 2019 The Authors.",
    "Copyright 2021 Example Ltd. All rights reserved.",
)

# Hard negatives: sentences that mention licences or rights without granting or reserving any.
_MENTION_TEMPLATES = (
    "We compared the {} with other licenses.",
    "What is the difference between the {} and the others?",
    "The history of the {} is told elsewhere.",
    "A talk about {} was given on Monday.",
    "Another license, such as the {}, may suit some authors better.",
    'The "other license" means either the {} or any later version of it.',
    "You have permission to combine any covered work with a work licensed under version 3 of the "
    "{} into a single combined work.",
    "The special requirements of the {} concern some programs only.",
    "A compatible license makes it possible to combine a program with other software that is "
    "released under the {}.",
    "Being compatible with the {} doesn't mean that its terms apply.",
    "Works under {} are common, and critics of it are not rare.",
    "He wrote his thesis under MIT supervision.",
    "The team under the MIT president met in the spring.",
    "Material from the public domain is discussed in the next chapter.",
    "She studied at MIT and was released from the hospital in May.",
    "The Apache web server is running version 2.0.",
    "You need a driving license and the permission of the owner.",
    "The general public has all the rights of access.",
    "All seats are reserved.",
    "The bar is licensed under the rules of the city.",
    "This work is distributed under the terms of the agreement.",
    "Licensed under the Example Community License, Version 1.0.",
    "The film was released under a new title.",
    "Copyright law protects creative work in any form.",
    "See the license file for the terms and conditions.",
)


def generate_labelled_paragraphs(
    background_texts: Sequence[str], per_family: int, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield (paragraph, family) pairs. Background texts and hard negatives are `UNKNOWN`."""
    rng, background_texts = Random(seed), list(background_texts) or [""]
    for name, family in FAMILIES.items():
        for _ in range(per_family):
            notice = _generate_notice(family, rng)
            if rng.random() < 0.15:
                notice = f"{rng.choice(_COPYRIGHT_LINES)} {notice}"
            yield _add_context(notice, background_texts, rng), name
        for _ in range(per_family // 2):
            yield _add_context(
                _generate_hard_negative(family, rng), background_texts, rng
            ), UNKNOWN
    yield from ((paragraph, UNKNOWN) for paragraph in background_texts)


def _generate_notice(family: LicenseFamily, rng: Random) -> str:
    draw = rng.random()
    phrases = family.wording + family.reservations
    if draw < 0.12 * len(phrases):
        words = rng.choice(phrases).split()
        num_words = rng.randint(min(len(words), 12), len(words))
        start = rng.randint(0, len(words) - num_words)
        return " ".join(words[start : start + num_words])
    if draw > 0.9 and family.identifiers:
        return f"SPDX-License-Identifier: {rng.choice(family.identifiers)}"
    return _generate_grant(rng.choice(family.names), rng)


def _generate_hard_negative(family: LicenseFamily, rng: Random) -> str:
    """Generate a mention of the family, a negated grant, or a grant of an unlisted licence."""
    draw = rng.random()
    name = rng.choice(family.names)
    if draw < 0.5:
        return rng.choice(_MENTION_TEMPLATES).format(name)
    if draw < 0.85:
        return " ".join(
            [*map(rng.choice, (_SUBJECTS, _NEGATIONS, _VERBS, _CONNECTIVES)), name]
        )
    return _generate_grant(rng.choice(_UNLISTED_LICENSES), rng)


def _generate_grant(name: str, rng: Random) -> str:
    name = f"{name} {rng.choice(_VERSIONS)}"
    if rng.random() < 0.35:
        return rng.choice(_GRANT_TEMPLATES).format(name)
    return " ".join(
        [*map(rng.choice, (_SUBJECTS, _AUXILIARIES, _VERBS, _CONNECTIVES)), name]
    )


def _add_context(sentence: str, background_texts: Sequence[str], rng: Random) -> str:
    prefix, suffix = (
        _sample_passage(background_texts, rng) if rng.random() < 0.2 else ""
        for _ in range(2)
    )
    return f"{prefix} {sentence} {suffix}".strip()


def _sample_passage(background_texts: Sequence[str], rng: Random) -> str:
    """Sample a background passage to use as context. Each full line is also its own example."""
    line = rng.choice(background_texts)
    start = rng.randrange(max(len(line) - _PASSAGE_CHARACTERS, 0) + 1)
    return line[start : start + _PASSAGE_CHARACTERS]
