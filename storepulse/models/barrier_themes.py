"""Extract recurring themes from the purchase barriers that reps entered as free text.

Free-text notes are unique, so none reaches the market profile's top eight, but they share topics.
Keywords are extracted by splitting on stop words and punctuation, as in RAKE (Rose et al.,
"Automatic keyword extraction from individual documents", 2010). In Spanish the topic follows an
article, as in "duda sobre *el seguro*", unless that article is part of an adverbial phrase of time,
place or accompaniment, as in "tras las lluvias". Themes are derived from the notes, not predefined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.functions.cells import FREE_TEXT_PREFIX
from storepulse.operators.cleaning import texts
from storepulse.operators.skew import join_lookup
from storepulse.reports.leads import IS_INTERESTED
from storepulse.storage.scratch import materialize

NO_THEME = "(sin tema recurrente)"

# Spanish stop words, grouped by their role in phrase extraction.
ARTICLES = "el la los las un una unos unas su sus al del".split()
ADVERBIAL_PREPOSITIONS = "en con tras durante desde hasta hacia entre".split()
OTHER_STOP_WORDS = """
    a ahora algo ante antes aún aunque bastante cerca como cuando de demasiado después donde e es
    esa ese eso está esta están este esto fue ha han hay le les lo más me menos mi mucha mucho muy
    ni no nos o otra otro para pero poca poco por porque que se según ser si sí sin sobre solo son
    también tan tiene tienen todavía u y ya
""".split()


def _any_of(words: list[str]) -> str:
    return rf"(?:{'|'.join(words)})\b"


_STOP_WORD = _any_of(ARTICLES + ADVERBIAL_PREPOSITIONS + OTHER_STOP_WORDS)
_WORD = rf"\b(?!{_STOP_WORD})[\p{{L}}\p{{M}}]{{3,}}+"
_PHRASE = rf"{_WORD}(?: {_WORD})*+"
_SUBJECT = (
    rf"(?U)(?<!\b{_any_of(ADVERBIAL_PREPOSITIONS)} )\b{_any_of(ARTICLES)} ++({_PHRASE})"
)
_CLAUSE_END = r"(?U)[,;.!?\n]|\b(?:y|pero)\b"
# An adverbial phrase extends from its preposition to the end of the clause.
_ADVERBIAL_PHRASE = rf"(?U)\b{_any_of(ADVERBIAL_PREPOSITIONS)}.*"
# A lowercase word followed by a capitalised one, as in "sector Norte", names a place or a person.
_PROPER_NAME = r"(?U)\b\p{Ll}++ \p{Lu}\p{Ll}++"
_BARE_PHRASE = rf"(?U)({_PHRASE})"


def _extract_phrases(note_col: str) -> Column:
    """Extract each clause's subjects, falling back to its keywords if it has none ("muy caro")."""

    def extract_from_clause(clause: Column) -> Column:
        subjects = F.regexp_extract_all(F.lower(clause), F.lit(_SUBJECT))
        without_names = F.lower(F.regexp_replace(clause, _PROPER_NAME, ""))
        without_adverbials = F.regexp_replace(without_names, _ADVERBIAL_PHRASE, "")
        keywords = F.regexp_extract_all(without_adverbials, F.lit(_BARE_PHRASE))
        return F.when(F.size(subjects) > 0, subjects).otherwise(keywords)

    return F.array_distinct(
        F.flatten(F.transform(F.split(note_col, _CLAUSE_END), extract_from_clause))
    )


def _stem(phrase: Column) -> Column:
    """Strip accents and plural endings from a phrase so that its variants share a grouping key."""
    unaccented = F.translate(phrase, "áéíóúü\u0301", "aeiouu")
    return F.regexp_replace(unaccented, r"(?<=\S{3})(?:es|e|s)(?!\S)", "")


def extract_barrier_themes(
    visits: DataFrame, min_share: float = 0.01, min_visits: int = 2
) -> DataFrame:
    """Count visits, stores and interested prospects per theme, with the shortest note as an example.

    A theme is recurring if at least `min_visits` and `min_share` of the free-text visits mention
    it, and is labelled with its most frequent wording. A visit counts under each of its themes, or
    once under `NO_THEME` if it has none, so every free-text visit is accounted for.
    """
    free_text = visits.filter(F.col("limitantes_compra").startswith(FREE_TEXT_PREFIX))
    note = F.expr(
        f"trim(substring(limitantes_compra, {len(FREE_TEXT_PREFIX) + 1})) AS note"
    )
    notes = materialize(
        free_text.groupBy(note, *texts("tienda"))
        .agg(
            F.expr("count(*) AS visits"),
            F.expr(f"count_if({IS_INTERESTED}) AS interested"),
        )
        .withColumn("phrases", _extract_phrases("note"))
    )
    total_visits = notes.agg(F.expr("coalesce(sum(visits), 0)")).first()[0]

    mentions = notes.withColumn(
        "stem", F.explode_outer(F.array_distinct(F.transform("phrases", _stem)))
    ).drop("phrases")
    recurring_stems = (
        mentions.groupBy("stem")
        .agg(F.expr("sum(visits) AS visits"))
        .filter(f"visits >= {max(min_visits, min_share * total_visits)}")
    )
    themes = (
        notes.selectExpr("explode(phrases) AS phrase", "visits")
        .groupBy("phrase")
        .agg(F.expr("sum(visits) AS uses"))
        .groupBy(_stem(F.col("phrase")).alias("stem"))
        .agg(F.expr("min_by(phrase, struct(-uses, phrase)) AS theme"))
        .join(recurring_stems, "stem", "left_semi")
    )
    note_themes = (
        join_lookup(mentions, themes, ["stem"], "left")
        .groupBy("note", "tienda", "visits", "interested")
        .agg(F.expr("collect_set(theme) AS themes"))
        .selectExpr("*", "explode_outer(themes) AS theme")
    )
    return note_themes.groupBy(F.expr(f"coalesce(theme, '{NO_THEME}') AS theme")).agg(
        F.expr("sum(visits) AS visits"),
        F.expr(f"try_divide(sum(visits), {total_visits}) AS share"),
        F.expr("count(DISTINCT tienda) AS stores"),
        F.expr("sum(interested) AS interested"),
        F.expr("min_by(note, struct(length(note), note)) AS example"),
    )
