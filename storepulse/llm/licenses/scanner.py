"""Licence notice detection for every paragraph of a corpus.

A multinomial logistic regression on a paragraph's unigrams and bigrams predicts the probability of
each licence family and of `unknown`, the class for all other text. A temperature and an offset for
`unknown` are calibrated on held-out examples. Each paragraph assigned to a family is then aligned
with that family's full templates, and confirmed if it contains one. Mentions, negated grants and
unlisted licences are trained as `unknown`.

The model is small enough to broadcast, so scanning needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cache
from itertools import filterfalse, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm.kernels.arrays import lengths_to_offsets, list_array, struct_array
from storepulse.llm.licenses.comparison import best_template, may_be_notice
from storepulse.llm.licenses.examples import UNKNOWN, generate_labelled_paragraphs
from storepulse.llm.licenses.paragraphs import NGramVocabulary, split_paragraphs
from storepulse.llm.licenses.templates import FAMILIES
from storepulse.llm.tasks import bounded_sample, map_texts, sanitize_text

CLASSES = (UNKNOWN, *FAMILIES)

_FINDING_FIELDS = "start:int,end:int,family:string,probability:double,similarity:double,template:string"
_EXAMPLES_PER_FAMILY = 300
_RIGHTS_RESERVED_PHRASES = [
    phrase for family in FAMILIES.values() for phrase in family.reservations
]


@dataclass(frozen=True)
class LicenseScanner:
    """A calibrated classifier with `weights[feature, class]` and an intercept per `CLASSES` entry."""

    ngrams: NGramVocabulary
    weights: np.ndarray
    intercepts: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, max_background_docs: int = 2_000) -> LicenseScanner:
        """Train on template variants, with one negative line per sampled document.

        At most `max_background_docs` documents are sampled. Lines that name a licence or quote a
        template are excluded, because they may be real notices.
        """
        texts = bounded_sample(
            docs.select("doc_id", "text"), max_background_docs, "doc_id"
        )
        lines = texts.withColumn("lines", F.split(sanitize_text(), "\n"))
        sample = lines.selectExpr(
            "lines[pmod(hash(doc_id), size(lines))] AS line"
        ).toArrow()
        background_texts = sorted(
            filterfalse(may_be_notice, sample["line"].to_pylist())
        )
        examples = list(
            generate_labelled_paragraphs(background_texts, _EXAMPLES_PER_FAMILY)
        )
        return cls.from_examples(docs.sparkSession, examples)

    @classmethod
    def from_examples(
        cls, spark: SparkSession, examples: Sequence[tuple[str, str]]
    ) -> LicenseScanner:
        """Train on (paragraph, class) pairs, holding out every fifth one for calibration."""
        paragraphs = pa.array([paragraph for paragraph, _ in examples])
        labels = np.array([CLASSES.index(name) for _, name in examples])
        is_train = np.arange(len(labels)) % 5 > 0
        ngrams = NGramVocabulary.of(paragraphs.filter(is_train), min_count=8)
        features, offsets = ngrams.features(paragraphs.filter(is_train))
        rows = [
            (
                float(label),
                Vectors.sparse(len(ngrams), features[start:end], np.ones(end - start)),
            )
            for label, (start, end) in zip(labels[is_train], pairwise(offsets))
        ]
        metadata = {"ml_attr": {"type": "nominal", "num_vals": len(CLASSES)}}
        train_df = spark.createDataFrame(rows, ["label", "features"]).withMetadata(
            "label", metadata
        )
        model = LogisticRegression(
            family="multinomial",
            regParam=1e-4,
            standardization=False,
            maxIter=60,
            tol=1e-4,
        ).fit(train_df.coalesce(1))
        weights = np.ascontiguousarray(model.coefficientMatrix.toArray().T)
        scanner = cls(ngrams, weights, model.interceptVector.toArray())
        return scanner._calibrated(paragraphs.filter(~is_train), labels[~is_train])

    def scan(self, docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
        """Return `doc_id`, the sorted confirmed `licenses` and all `findings` for each document.

        A finding is a paragraph whose predicted class is a licence `family`. It holds the `start`
        and `end` offsets in code points, the class `probability`, and the `similarity` to the
        closest `template`. It is `confirmed` if the similarity is at least `min_similarity`.
        "All rights reserved" counts towards `licenses` only if nothing else is confirmed.

        Class ties resolve to `unknown`. Null and empty texts have no findings, and long texts are
        not truncated. Each input row produces one output row regardless of its id, including
        duplicates. Other columns are ignored, and empty input produces an empty result.
        """
        raw_findings = map_texts(
            docs.sparkSession, self._findings, f"array<struct<{_FINDING_FIELDS}>>"
        )
        findings = F.transform(
            "found", lambda x: x.withField("confirmed", x.similarity >= min_similarity)
        )
        scanned = docs.select("doc_id", raw_findings.alias("found")).withColumn(
            "findings", findings
        )
        confirmed = F.filter("findings", lambda x: x.confirmed)
        explicit_notices = F.filter(
            confirmed, lambda x: ~x.template.isin(_RIGHTS_RESERVED_PHRASES)
        )
        families = (
            F.when(F.size(explicit_notices) > 0, explicit_notices)
            .otherwise(confirmed)
            .family
        )
        licenses = F.array_sort(F.array_distinct(families)).alias("licenses")
        return scanned.select("doc_id", licenses, "findings")

    def probabilities(self, paragraphs: pa.Array) -> np.ndarray:
        """Return the class probabilities for each paragraph, in `CLASSES` order."""
        return _softmax(self._logits(paragraphs))

    def _logits(self, paragraphs: pa.Array) -> np.ndarray:
        features, offsets = self.ngrams.features(paragraphs)
        logits = np.tile(self.intercepts, (len(paragraphs), 1))
        has_features = np.diff(offsets) > 0
        logits[has_features] += np.add.reduceat(
            self.weights[features], offsets[:-1][has_features]
        )
        return logits

    def _calibrated(self, paragraphs: pa.Array, labels: np.ndarray) -> LicenseScanner:
        """Return a copy adjusted by the temperature and `unknown` offset that minimize log loss.

        As in Platt scaling, the targets are smoothed so that perfectly classified examples don't
        make the model overconfident.
        """
        logits = self._logits(paragraphs)
        unknown_mask = np.eye(len(CLASSES))[0]
        smoothing = 1 / (np.bincount(labels)[labels, None] + 2)
        targets = np.eye(len(CLASSES))[labels] * (1 - smoothing) + smoothing / len(
            CLASSES
        )

        def log_loss(params: tuple[float, float]) -> float:
            scale, offset = params
            return -(
                targets
                * np.log(_softmax(scale * logits + offset * unknown_mask) + 1e-300)
            ).sum()

        scale, offset = min(
            product(np.geomspace(0.25, 4, 17), np.linspace(-4, 4, 17)), key=log_loss
        )
        intercepts = scale * self.intercepts + offset * unknown_mask
        return replace(self, weights=scale * self.weights, intercepts=intercepts)

    def _findings(self, texts: pa.Array) -> pa.Array:
        paragraphs, text_offsets = split_paragraphs(texts)
        probabilities = self.probabilities(paragraphs)
        candidates = np.flatnonzero(probabilities.argmax(axis=1))
        families = [
            CLASSES[label] for label in probabilities[candidates].argmax(axis=1)
        ]
        best_matches = list(
            map(cache(best_template), paragraphs.take(candidates).to_pylist(), families)
        )

        char_offsets = lengths_to_offsets(pc.utf8_length(paragraphs).to_numpy())
        starts = (
            char_offsets[candidates]
            - char_offsets[
                text_offsets[np.searchsorted(text_offsets, candidates, "right") - 1]
            ]
        )
        lengths = pc.utf8_length(
            pc.utf8_rtrim_whitespace(paragraphs.take(candidates))
        ).to_numpy()
        fields = {
            "start": starts.astype(np.int32),
            "end": (starts + lengths).astype(np.int32),
            "family": pa.array(families, pa.string()),
            "probability": probabilities[candidates].max(axis=1),
            "similarity": pa.array(
                [similarity for similarity, _ in best_matches], pa.float64()
            ),
            "template": pa.array(
                [template for _, template in best_matches], pa.string()
            ),
        }
        return list_array(
            np.searchsorted(candidates, text_offsets), struct_array(fields)
        )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
