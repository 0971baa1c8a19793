"""Match paragraphs against full license templates by word-level edit distance.

Both sides are normalized first: articles are removed, granting verbs are mapped to one canonical
verb, and the longest license name at each position is replaced with a placeholder for its family.
This makes "GNU Lesser General Public License" a different token from "GNU General Public License"
rather than a near match. Negated grants are removed as well.
"""

from __future__ import annotations

import re
from functools import cache

import numpy as np
import pyarrow as pa

from storepulse.llm.licenses.paragraphs import tokenize_notices
from storepulse.llm.licenses.templates import FAMILIES, GRANTING_VERBS

_FAMILY_PLACEHOLDER_PATTERN = r"<[a-z-]+>"
_NEGATION_PATTERN = re.compile(
    r"\b(?:not|never|neither|nor|cannot|t|no longer)(?: be| been| being| yet| currently| itself)*"
    r" (?:licensed|under|subject|governed|covered|dedicated|in)"
    rf"(?: \S+){{0,5}}? (?:{_FAMILY_PLACEHOLDER_PATTERN}|domain)"
)
_VERB_PATTERN = re.compile(rf"\b(?:{'|'.join(GRANTING_VERBS)})\b")
_ARTICLE_PATTERN = re.compile(r"\b(?:the|an?) ")


def best_template(paragraph: str, family: str) -> tuple[float, str]:
    """Return (similarity, template) for the family's best match to any span of the paragraph.

    Similarity is 1 minus the edit distance divided by the template's word count. The license name
    must match exactly. Ties go to the first template.
    """
    words = normal_form(paragraph)
    word_to_id = {word: word_id for word_id, word in enumerate(dict.fromkeys(words))}
    word_ids = np.array([word_to_id[word] for word in words])
    positions = np.arange(len(words) + 1)

    def compute_similarity(template: list[str]) -> float:
        distances = np.zeros_like(positions)
        for word in template:
            cost = (
                len(template) if re.fullmatch(_FAMILY_PLACEHOLDER_PATTERN, word) else 1
            )
            substitution_costs = distances[:-1] + cost * (
                word_ids != word_to_id.get(word, -1)
            )
            distances = np.append(
                distances[0] + cost,
                np.minimum(substitution_costs, distances[1:] + cost),
            )
            distances = np.minimum.accumulate(distances - positions) + positions
        return max(len(template) - int(distances.min()), 0) / len(template)

    scored = (
        (compute_similarity(tokens), template)
        for template, tokens in _normalize_templates(family).items()
    )
    return max(scored, key=lambda pair: pair[0])


def may_be_notice(text: str) -> bool:
    """Return whether the normalized text contains a license name or an exact template match."""
    normalized = " ".join(normal_form(text))
    templates = (
        tokens
        for family in FAMILIES
        for tokens in _normalize_templates(family).values()
    )
    return "<" in normalized or any(
        " ".join(tokens) in normalized for tokens in templates
    )


def normal_form(text: str) -> list[str]:
    """Return the normalized tokens used for template matching."""
    pattern, family_by_name = _names()
    with_placeholders = pattern.sub(
        lambda match: f"<{family_by_name[match[0]]}>", _normalize_text(text)
    )
    return _NEGATION_PATTERN.sub(
        "not",
        _VERB_PATTERN.sub("licensed", _ARTICLE_PATTERN.sub("", with_placeholders)),
    ).split()


def _normalize_text(text: str) -> str:
    return " ".join(tokenize_notices(pa.array([text]))[0].to_pylist())


@cache
def _names() -> tuple[re.Pattern, dict[str, str]]:
    family_by_name = {
        _normalize_text(n): key
        for key, f in FAMILIES.items()
        for n in (*f.names, *f.identifiers)
    }
    return (
        re.compile(
            rf"\b(?:{'|'.join(sorted(family_by_name, key=len, reverse=True))})\b"
        ),
        family_by_name,
    )


@cache
def _normalize_templates(family: str) -> dict[str, list[str]]:
    return {
        template: normal_form(template) for template in FAMILIES[family].templates()
    }
