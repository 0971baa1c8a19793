"""Detect and mask PII with a semi-Markov conditional random field (CRF).

The model scores every short token span in each line using span-level features: shape, digits,
checksum, words and context words. Dynamic programming then decodes boundaries and entity types
jointly. Regex matches are always kept, and the model adds to them: names, street addresses, local
phone numbers, mistyped card numbers, obfuscated email addresses, IPv6 addresses, secret keys and
social security numbers.

The model has a fixed size and is broadcast, so no shuffle is needed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.personal_data.examples import generate_synthetic_examples
from storepulse.llm.personal_data.features import Tokens
from storepulse.llm.personal_data.patterns import (
    KINDS,
    PiiSpan,
    find_pattern_spans_batch,
)
from storepulse.llm.personal_data.span_model import SpanModel
from storepulse.llm.tasks import bounded_sample, map_texts, sanitize_text

_SPANS_TYPE = "array<struct<start:int,end:int,kind:string,by_pattern:boolean>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int32(),
            "end": pa.int32(),
            "kind": pa.utf8(),
            "by_pattern": pa.bool_(),
        }
    )
)
_DEFAULT_EXAMPLES = 16_000


@dataclass(frozen=True)
class Detector:
    """PII detector that combines regex patterns with a trained span model."""

    model: SpanModel

    @classmethod
    @cache
    def default(cls) -> Detector:
        """Return a detector trained on synthetic data, so results don't depend on the corpus."""
        return cls(SpanModel.fit(list(generate_synthetic_examples(_DEFAULT_EXAMPLES))))

    @classmethod
    def fit(cls, labelled_df: DataFrame, max_examples: int = 20_000) -> Detector:
        """Train on at most `max_examples` rows, each with a `text` and all of its PII `spans`.

        Each span has a `start`, an `end` and a `kind` from `KINDS`. A span is ignored if any field
        is null, or if it doesn't consist of at most 16 whole tokens on a single line.
        """
        valid_spans = F.expr(
            "filter(spans, s -> s.start < s.end AND s.kind IS NOT NULL) AS spans"
        )
        examples_df = labelled_df.select(sanitize_text().alias("text"), valid_spans)
        sample = bounded_sample(examples_df, max_examples, "text").collect()
        spans = (
            [PiiSpan(s.start, s.end, s.kind) for s in row.spans or ()] for row in sample
        )
        return cls(
            SpanModel.fit(
                [(row.text, row_spans) for row, row_spans in zip(sample, spans)]
            )
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `spans`, an array of (`start`, `end`, `kind`, `by_pattern`) structs.

        Offsets are in code points and `end` is exclusive. Spans are sorted by start, then kind, and
        may overlap; model spans contained in a regex match are dropped. Score ties resolve to no
        span, then to the first kind. Null and empty texts have no spans, and long texts are not
        truncated. Each input row produces one output row regardless of its ID, including duplicate
        rows. Other columns are ignored, and empty input produces empty output.
        """
        spans = map_texts(docs.sparkSession, self._span_lists, _SPANS_TYPE)
        return docs.select("doc_id", spans.alias("spans"))

    def mask(self, docs: DataFrame) -> DataFrame:
        """Replace each PII span in `text` with a tag like `<EMAIL>`, keeping all rows and columns.

        Overlapping spans are merged and tagged with the first span's kind. Null text stays null.
        """
        masked = map_texts(docs.sparkSession, self._masked_texts, "string")
        return docs.withColumn("text", F.coalesce(masked, "text"))

    def spans(self, texts: pa.Array) -> dict[int, list[tuple[int, int, str, bool]]]:
        """Return the detected spans keyed by index in `texts`, omitting texts with no spans."""
        tokens = Tokens(texts)
        spans_by_row = defaultdict(lambda: ([], []))
        for row, span in find_pattern_spans_batch(texts):
            spans_by_row[row][0].append(span)
        first, end, kinds = (
            np.array(self.model.entities(tokens), np.int64).reshape(-1, 3).T
        )
        rows = np.searchsorted(tokens.origins, tokens.start[first], "right") - 1
        offsets = [tokens.start[first], tokens.end[end - 1]] - tokens.origins[rows]
        for row, start, end, kind in np.transpose([rows, *offsets, kinds]).tolist():
            spans_by_row[row][1].append(PiiSpan(start, end, KINDS[kind]))
        return {row: _merge_spans(*spans) for row, spans in spans_by_row.items()}

    def _span_lists(self, texts: pa.Array) -> pa.Array:
        spans_by_row = self.spans(texts)
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))], _SPANS_ARROW_TYPE
        )

    def _masked_texts(self, texts: pa.Array) -> pa.Array:
        """Return the masked texts, with null for texts that need no masking."""
        masked = [None] * len(texts)
        for row, spans in self.spans(texts).items():
            text, parts, cursor = texts[row].as_py(), [], 0
            for start, end, kind, _ in spans:
                if start >= cursor:
                    parts += text[cursor:start], f"<{kind.upper()}>"
                cursor = max(cursor, end)
            masked[row] = "".join([*parts, text[cursor:]])
        return pa.array(masked, pa.string())


def _merge_spans(
    pattern_spans: Sequence[PiiSpan], model_spans: Sequence[PiiSpan]
) -> list[tuple]:
    """Return pattern spans plus the model spans they don't cover, sorted and flagged by source."""
    merged, max_pattern_end = [], 0
    tagged = [(*span, True) for span in pattern_spans] + [
        (*span, False) for span in model_spans
    ]
    for start, end, kind, by_pattern in sorted(tagged, key=lambda span: span[0]):
        if by_pattern or end > max_pattern_end:
            merged.append((start, end, kind, by_pattern))
        if by_pattern:
            max_pattern_end = max(max_pattern_end, end)
    return sorted(merged, key=lambda span: (span[0], KINDS.index(span[2])))
