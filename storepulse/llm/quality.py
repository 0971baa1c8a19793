"""Score text quality with a weighted k-nearest-neighbours (kNN) model.

A bounded sample of labelled texts is projected into a latent semantic space and broadcast. Each
task projects its own texts, computes exact cosine similarities to all labelled vectors in blocks,
and weights the nearest neighbours' labels by similarity. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storepulse.llm.kernels.arrays import lengths_to_offsets, list_array, struct_array
from storepulse.llm.kernels.strings import chunk_texts
from storepulse.llm.kernels.terms import NUM_TERMS, LatentSpace, term_counts
from storepulse.llm.tasks import (
    bounded_sample,
    map_texts,
    prepare_session,
    sanitize_text,
)

ACCEPTANCE_THRESHOLD = 0.5

_TEXTS_PER_BLOCK = 64
# Weights are cosine similarity to this power, so a few close neighbours outweigh many distant ones.
_VOTE_SHARPNESS = 4
_PRIOR_VOTE = 1e-3
_TIE_TOLERANCE = 1e-9
_DECIMALS = 9


@dataclass(frozen=True)
class QualityModel:
    """A kNN model over latent-space vectors. Each label is the mean of a text's binary labels."""

    space: LatentSpace
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_labelled: int = 4_096,
        dimensions: int = 64,
        neighbours: int = 15,
    ) -> QualityModel:
        """Fit the model on at most `max_labelled` documents that have a `quality` in `labels`.

        IDF weights are computed over all documents. Labels other than 0 and 1, with a null id or
        with no matching document are ignored. Repeated labels are averaged, and identical texts
        are deduplicated.
        """
        doc_labels = (
            labels.filter("quality IN (0, 1)").groupBy("doc_id").agg(F.avg("quality"))
        )
        doc_labels = doc_labels.toDF("doc_id", "label").join(
            docs.select("doc_id").distinct(), "doc_id"
        )
        sampled_labels = F.broadcast(bounded_sample(doc_labels, max_labelled, "doc_id"))
        terms = map_texts(
            docs.sparkSession, _sparse_counts, "array<struct<term:short,n:float>>"
        )
        labelled = (
            docs.select("doc_id", "text")
            .join(sampled_labels, "doc_id")
            .withColumn("terms", terms)
        )
        deduplicated = labelled.groupBy("terms").agg(F.avg("label").alias("label"))
        # An id can match multiple rows, so reapply the limit after the join.
        sample = deduplicated.orderBy(F.xxhash64("terms")).limit(max_labelled).toArrow()

        counts = _dense_counts(sample["terms"].combine_chunks())
        space = LatentSpace.fit(counts, _inverse_document_frequencies(docs), dimensions)
        vectors = np.vstack(
            [space.vectors(block) for block in np.array_split(counts, 16)]
        )
        return cls(space, vectors, sample["label"].to_numpy(), neighbours)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and a `score` from 0 to 1 that depends only on the full text.

        All labelled texts tied with the k-th neighbour are included. A text with no similar
        neighbours, such as a null or empty one, gets the mean label, or 0.5 if there were no
        labels. Each input row produces one output row regardless of its id. Other columns are
        ignored, and empty input produces empty output.
        """
        return docs.select("doc_id", self._score(docs).alias("score"))

    def accepted(
        self, docs: DataFrame, min_score: float = ACCEPTANCE_THRESHOLD
    ) -> DataFrame:
        """Filter to rows that score at least `min_score`, preserving all columns."""
        return docs.filter(self._score(docs) >= min_score)

    def _score(self, docs: DataFrame) -> Column:
        return map_texts(docs.sparkSession, self._score_texts, "double")

    def _score_texts(self, texts: pa.Array) -> pa.Array:
        if not len(self.labels):
            return pa.array(np.full(len(texts), ACCEPTANCE_THRESHOLD))
        vectors = self.space.vectors(term_counts(texts))
        blocks = (
            vectors[i : i + _TEXTS_PER_BLOCK]
            for i in range(0, len(texts), _TEXTS_PER_BLOCK)
        )
        # Floating-point error varies by block, so round to give identical texts the same score.
        return pa.array(
            np.concatenate([self._vote(block) for block in blocks]).round(_DECIMALS)
        )

    def _vote(self, vectors: np.ndarray) -> np.ndarray:
        similarities = vectors @ self.vectors.T
        kth = -min(self.neighbours, len(self.labels))
        cutoff = np.partition(similarities, kth, axis=1)[:, kth, None] - _TIE_TOLERANCE
        text_idx, neighbour_idx = np.divmod(
            np.flatnonzero(similarities > np.maximum(cutoff, 0)), len(self.labels)
        )
        weights = similarities[text_idx, neighbour_idx] ** _VOTE_SHARPNESS
        positive_weight = np.bincount(
            text_idx, weights * self.labels[neighbour_idx], len(vectors)
        )
        total_weight = np.bincount(text_idx, weights, len(vectors))
        return (positive_weight + _PRIOR_VOTE * self.labels.mean()) / (
            total_weight + _PRIOR_VOTE
        )


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute each term's smoothed IDF. Each task emits one count per term plus its row count."""
    prepare_session(docs.sparkSession)

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(NUM_TERMS + 1, np.int64)
        for batch in batches:
            for chunk in chunk_texts(batch.column(0)):
                doc_counts += np.append(
                    np.count_nonzero(term_counts(chunk), axis=0), len(chunk)
                )
        yield pa.record_batch({"term": np.arange(NUM_TERMS + 1), "texts": doc_counts})

    partial_counts = docs.select(sanitize_text()).mapInArrow(
        count_doc_frequencies, "term long, texts long"
    )
    doc_counts = np.zeros(NUM_TERMS + 1)
    for term, count in partial_counts.groupBy("term").sum("texts").collect():
        doc_counts[term] = count
    return 1 + np.log((1 + doc_counts[NUM_TERMS]) / (1 + doc_counts[:NUM_TERMS]))


def _sparse_counts(texts: pa.Array) -> pa.Array:
    counts = term_counts(texts)
    rows, terms = np.nonzero(counts)
    entries = struct_array({"term": terms.astype(np.int16), "n": counts[rows, terms]})
    return list_array(lengths_to_offsets(np.count_nonzero(counts, axis=1)), entries)


def _dense_counts(sparse: pa.ListArray) -> np.ndarray:
    counts = np.zeros((len(sparse), NUM_TERMS), np.float32)
    terms, values = sparse.flatten().flatten()
    counts[sparse.value_parent_indices().to_numpy(), terms.to_numpy()] = (
        values.to_numpy()
    )
    return counts
