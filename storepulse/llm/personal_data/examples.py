"""Synthetic training data for the default model. All names, addresses, numbers and keys are fake."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from random import Random

from storepulse.llm.personal_data.lexicon import GIVEN_NAMES, STREETS, TITLES
from storepulse.llm.personal_data.patterns import (
    PiiSpan,
    extract_digits,
    luhn_checksum,
    find_pattern_spans,
)

# Common English words used as filler.
_COMMON_WORDS = """
    a about after all also an and any are as at be been before between but by can each for from had
    has have he her his how if in into is it its last may more most new no not now of on one only or
    other our out over she so some than that the the the their then there they this to two under up
    was we were when which who will with year you your
""".split()

# Each placeholder in a template is replaced with a random value; other characters are literals.
_PLACEHOLDER_GENERATORS = {
    "#": lambda rng: rng.choice(string.digits),
    "%": lambda rng: str(rng.randrange(256)),
    "*": lambda rng: rng.choice("0123456789abcdef"),
    "?": lambda rng: rng.choice(string.ascii_letters + 3 * string.digits),
    "~": lambda rng: _word(rng),
    "^": lambda rng: _word(rng).capitalize(),
    "&": lambda rng: rng.choice(TITLES),
    "§": lambda rng: rng.choice(GIVEN_NAMES),
    "¶": lambda rng: rng.choice(STREETS),
    "!": lambda rng: rng.choice(
        ("com", "com", "org", "net", "edu", "io", "de", "fr", "es")
    ),
}
_PLACEHOLDER_PATTERN = re.compile(f"[{re.escape(''.join(_PLACEHOLDER_GENERATORS))}]")

# Three pipe-delimited lists per kind: context phrases, unambiguous templates, and ambiguous
# templates that only count as PII inside a context phrase.
_ENTITY_TEMPLATES = {
    "email": (
        "email: {}|write to {}|contact {}|<{}>|mailto:{}",
        "~@~.!|~.~@~.!|~##@~.!|~.##@~#.~.!|~_~@~-~.!|~.#@~.~.!|~+~@~.!|~ [at] ~ [dot] !|~.~[at]~.!|"
        "~ (at) ~ (dot) !|~(at)~.!|~ @ ~.!",
        "",
    ),
    "ip": (
        "host {}|from {}|IP: {}|address {}|server {}",
        "%.%.%.%|%.%.%.%|10.%.#.%|192.168.#.%|****:****:****:****:****:****:****:****|"
        "2001:db8::****:****|fe80::****:***:****",
        "",
    ),
    "card": (
        "card {}|Visa {}|card number: {}|card number is {}|card was {}|card is {}|tarjeta {}|"
        "card {} 12/27|{} 09/26",
        "################|################|#### #### #### ####|####-####-####-####|"
        "3### ###### #####|3##############|####.####.####.####",
        "################|#### #### #### ####|####-####-####-####",
    ),
    "phone": (
        "call {}|Tel: {}|Tel. {}|phone {}|fax {}|mobile: {}|phone number: {}|telephone {}",
        "+# (###) ###-####|+## ### ### ###|+## ## #### ####|+###########|(###) ###-####|"
        "###-###-####|###.###.####|0# ## ## ## ##|0### ### ####",
        "### ### ####|##########|###-####|0## #### ####|0#### ######",
    ),
    "secret": (
        'token = "{}"|token = "{}"|api_key={}|secret: {}|Bearer {}|password = \'{}\'|"key": "{}"',
        f"sk-{'?' * 32}|key_{'?' * 24}",
        f"{'*' * 32}|{'*' * 40}|{'*' * 40}|{'*' * 64}|{'?' * 24}|{'?' * 40}",
    ),
    "ssn": ("SSN {}|SSN: {}|social security {}", "###-##-####", ""),
    "name": (
        "Dear {}|signed {}|my name is {}|Her name was {}|Name: {}|Regards, {}|Sincerely, {}|"
        "Author: {}|Patient: {}|written by {}|I am {}",
        "&. ^|&. ^ ^|& ^|& ^ ^|&. § ^|§ ^|§ ^|§ ^|§ §|§ ^ ^|§ ^-^",
        "^ ^|^ ^|^ ^|^ ^|^ ^|^ ^|^ ^|^ ^|§",
    ),
    "address": (
        "lives at {}|I live at {}|Address: {}|ship to {}",
        "# ^ ¶|## ^ ¶|## ^ ¶|### ^ ¶|#### ^ ¶|## ^ ^ ¶|Calle ^ ##|## rue ^",
        "",
    ),
}

# Hard negatives: numbers, codes and capitalised words that aren't PII. Most resemble an entity.
_HARD_NEGATIVE_TEMPLATES = (
    "#|##|###|19##|20##|#####|#.#|##.##|#,###|$##.##|#,###,###|#.#######|##th|(#)|#-#|##/###|+##",
    "version #.#|version #|v#.#.#|#.##.#|~-~ #.#|^ #|~#|@~|0x****|~.~|~.~.~|~_~|~(~)|~[#]|www.~.!",
    "20##-0#-1#|1#/0#/20##|1#.0#.20##|1#:##|1#:##:##|19##-20##|20##-0#-1# 1#:##:##|pages ###-###",
    "ISBN 978-#-###-#####-#|order ##########|invoice ####-######|1#########|serial ############",
    "################|################|order ################|#### #### #### ####|##############",
    "19## 19## 19## 19##|20## 20## 20## 20##|### ### ####|Scores: ### ### ####|## ## ###|"
    "### ### ###|1# ## ## ## ##|# # # # # #|#### #### ####|1### ### ####|#.# #.# #.# #.#|###-####",
    f"commit {'*' * 40}|sha256: {'*' * 64}|checksum {'*' * 32}|md5 {'*' * 32}|{'*' * 32}|"
    f"{'*' * 40}|hash = \"{'*' * 40}\"|********-****-****-****-************",
    "^ ^|^ ^|^ ^|^ ^|^ ^|^ ^ ^|^ ^ ^ ^|^-^|The ^ ^|New ^|in ^ ^|is ^ ^|by ^ ^|^ ^-^",
    "^ ^|^ ^|^ ¶|## ^ ~|### ^ ^|20## ^ ^|# ^ ^|name is ~|Dear ~|name of ^|I am ~|Name: ~|card ##",
    "__~__|~.__~__()|~_~_~|~(~, ~)|~(~.~())|~.~(~)|[~] [~]|~ [~] ~|(~) ~ (~)|~=~|{~:#}|U+####|~+#",
    "^. ^|^. ^. ^|^, ^|- ^ ^|^ ^ ^|§|§ ~|San §|Santa §|St. § ^|st st|rd|# st|~ st|*#**|#e##|0#|:##",
)
# Cell templates and delimiters for numeric table rows.
_NUMBER_TEMPLATES = (
    "#|##|###|####|####|#####|######|%|19##|#.#|##.##|%.##|0.####|-#.##|#,###".split(
        "|"
    )
)
_CELL_DELIMITERS = (" ", " ", " ", "\t", ",", ", ", ";", " | ")
_TABLE_ROW_FRACTION = 0.15

_TRAILING_PUNCTUATION = ("",) * 16 + (*",,..;:!?", "...", "!!", "**", "$$$", " -", " |")


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> Iterator[tuple[str, list[PiiSpan]]]:
    """Yield lines that mix filler words, entities and hard negatives, with their entity spans."""
    rng = Random(seed)
    for _ in range(count):
        if rng.random() < _TABLE_ROW_FRACTION:
            yield _generate_table_row(rng)
            continue
        line, spans = "", []
        for _ in range(rng.randint(1, 3)):
            line += _generate_filler(rng)
            if rng.random() < 0.45:
                line += _generate_hard_negative(rng)
            else:
                kind = rng.choice([*_ENTITY_TEMPLATES, "name", "name", "phone", "card"])
                prefix, entity, suffix = _generate_entity(kind, rng)
                spans.append(
                    PiiSpan(len(line + prefix), len(line + prefix + entity), kind)
                )
                line += prefix + entity + suffix
            line += rng.choice(_TRAILING_PUNCTUATION) + " "
        line += _generate_filler(rng)
        uppercase = rng.random() < 0.1 and not {"name", "address"} & {
            span.kind for span in spans
        }
        yield line.upper() if uppercase else line, spans


def _generate_table_row(rng: Random) -> tuple[str, list[PiiSpan]]:
    """Generate a numeric row with at most one entity. Other cells may resemble a card number."""
    templates, delimiter = rng.sample(
        _NUMBER_TEMPLATES, rng.choice((1, 1, 4))
    ), rng.choice(_CELL_DELIMITERS)
    if is_card_like := rng.random() < 0.25:
        templates, delimiter = ["####"] * 9 + ["###", "##"], " "
    cells, spans = [
        _fill_template(rng.choice(templates), rng) for _ in range(rng.randint(3, 12))
    ], []
    if any(find_pattern_spans(delimiter.join(cells))):
        return _generate_table_row(rng)
    kind = rng.choice(("ip", "card", "phone", "phone", "ssn"))
    entity = _fill_template(rng.choice(_ENTITY_TEMPLATES[kind][1].split("|")), rng)
    if not is_card_like and delimiter not in entity and rng.random() < 0.5:
        cells = cells[: rng.choice((0, 1, 2, 3, 6))]
        index = rng.randint(0, len(cells))
        cells.insert(index, _with_check_digit(entity) if kind == "card" else entity)
        start = sum(len(cell + delimiter) for cell in cells[:index])
        spans.append(PiiSpan(start, start + len(entity), kind))
    return delimiter.join(cells), spans


def _with_check_digit(card: str) -> str:
    return card[:-1] + str(-luhn_checksum(extract_digits(card[:-1]) + "0") % 10)


def _generate_entity(kind: str, rng: Random) -> tuple[str, str, str]:
    phrases, unambiguous, ambiguous = (
        group.split("|") if group else [] for group in _ENTITY_TEMPLATES[kind]
    )
    index = rng.randrange(len(unambiguous + ambiguous))
    entity = _fill_template((unambiguous + ambiguous)[index], rng)
    is_unambiguous = index < len(unambiguous)
    # A card number in a context phrase counts even if mistyped, since it is nearly as sensitive.
    if kind == "card" and is_unambiguous:
        entity = _with_check_digit(entity)
    has_context = not is_unambiguous or rng.random() < 0.25
    prefix, suffix = rng.choice(phrases).split("{}") if has_context else ("", "")
    # Add a separator so the name doesn't merge with a capitalised filler word.
    if kind == "name":
        suffix += rng.choice([*",.\n", *[f" {_generate_filler_word(rng)}"] * 3])
    return prefix, entity, suffix


def _generate_hard_negative(rng: Random) -> str:
    negative = _fill_template(
        rng.choice(rng.choice(_HARD_NEGATIVE_TEMPLATES).split("|")), rng
    )
    return (
        _generate_hard_negative(rng) if any(find_pattern_spans(negative)) else negative
    )


def _fill_template(template: str, rng: Random) -> str:
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: _PLACEHOLDER_GENERATORS[match[0]](rng), template
    )


def _word(rng: Random) -> str:
    syllables = range(rng.randint(1, 4))
    return "".join(
        rng.choice("bcdfghjlmnprstvz") + rng.choice("aeiou") for _ in syllables
    )


def _generate_filler_word(rng: Random) -> str:
    return rng.choice(_COMMON_WORDS) if rng.random() < 0.5 else _word(rng)


def _generate_filler(rng: Random) -> str:
    words = (
        _generate_filler_word(rng) for _ in range(rng.choice((0, 1, 1, 2, 2, 3, 4)))
    )
    cased = (word.capitalize() if rng.random() < 0.2 else word for word in words)
    return "".join(word + rng.choice(_TRAILING_PUNCTUATION) + " " for word in cased)
