"""k-nearest-neighbour toxicity scoring that returns the labelled neighbours as evidence.

The corpus is scanned once to compute term counts, from which document frequencies are derived. A bounded sample of
labelled rows is stored in a block-max index that is shipped to every task, so scoring needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_struct_list_array,
)
from holdfast.llm.batches import map_texts, select_text_bytes
from holdfast.llm.block_max import MOST_EXAMPLES, BlockMaxIndex, SparseRows
from holdfast.llm.staging import persist_to_shared_folder
from holdfast.llm.toxic_terms import ANY_MARKER, FIRST_MARKER, MarkerTerms, select_terms

# Marker density is more predictive than the individual markers, so its term gets extra weight.
_DENSITY_BOOST = 3.0
# Added to each neighbour's distance so that an exact match gets the largest weight without the others being ignored.
_MIN_DISTANCE = 0.01
_NEIGHBOURS_TYPE = "array<struct<doc_id: long, cosine: double, toxic_share: double>>"


def _term_counts(batch: pa.RecordBatch) -> SparseRows:
    offsets = lengths_to_offsets(pc.list_value_length(batch["terms"]).to_numpy())
    return SparseRows(
        batch["terms"].flatten().to_numpy(),
        batch["counts"].flatten().to_numpy(),
        offsets,
    )


def tf_idf(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    """Return L2-normalised TF-IDF vectors, using the square root of each count as the term frequency."""
    row_indices = offsets_to_row_indices(counts.offsets)
    weights = np.sqrt(counts.values) * idf[counts.terms]
    return counts._replace(
        values=weights / np.sqrt(np.bincount(row_indices, weights**2))[row_indices]
    )


def _compute_weighted_votes(
    toxic_shares: np.ndarray, cosines: np.ndarray, mask: np.ndarray | bool = True
) -> np.ndarray:
    weights = mask / (1 - cosines + _MIN_DISTANCE)
    return (weights * toxic_shares).sum(axis=1) / np.maximum(weights.sum(axis=1), 1e-9)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_calibration(votes: np.ndarray, toxic_shares: np.ndarray) -> np.ndarray:
    """Return the intercept and non-negative slope of a logistic fit of labels on votes. An L2 penalty keeps both finite."""
    features = np.stack([np.ones_like(votes), votes])
    coefficients = np.zeros(2)
    l2_penalty = 0.01
    if np.cov(votes, toxic_shares, bias=True)[0, 1] <= 0:
        features[1] = 0
    for _ in range(30):
        probabilities = _sigmoid(coefficients @ features)
        hessian = (
            features * probabilities * (1 - probabilities)
        ) @ features.T + l2_penalty * np.eye(2)
        coefficients += np.linalg.solve(
            hessian,
            features @ (toxic_shares - probabilities) - l2_penalty * coefficients,
        )
    return coefficients


@dataclass(frozen=True)
class _Jury:
    """A calibrated k-NN classifier. Examples are deduplicated by term counts, keeping the smallest id and mean label."""

    terms: MarkerTerms
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    toxic_shares: np.ndarray
    neighbours: int
    curve: np.ndarray

    @classmethod
    def of(
        cls,
        examples: pa.RecordBatch,
        terms: MarkerTerms,
        idf: np.ndarray,
        num_neighbours: int,
    ) -> "_Jury":
        counts = _term_counts(examples)
        group_ids = (
            to_binary_array(counts.terms << 32 | counts.values, counts.offsets)
            .dictionary_encode()
            .indices.to_numpy()
        )
        first_indices = np.unique(group_ids, return_index=True)[1]
        vectors = tf_idf(counts.take(first_indices), idf)
        row_indices = offsets_to_row_indices(vectors.offsets)
        density = np.bincount(
            row_indices, vectors.values * (vectors.terms == ANY_MARKER)
        )
        order = np.lexsort((vectors.values[vectors.offsets[:-1]], density))
        vectors = vectors.take(order)
        doc_ids = examples["doc_id"].to_numpy()[first_indices[order]]
        toxic_shares = (
            np.bincount(group_ids, examples["toxic"].to_numpy(False))
            / np.bincount(group_ids)
        )[order]
        index = BlockMaxIndex(vectors, len(terms))

        # Calibrate on leave-one-out votes, so that no example contributes to its own score.
        nearest, cosines = index.nearest(vectors, num_neighbours + 1)
        votes = _compute_weighted_votes(
            toxic_shares[nearest], cosines, nearest != np.arange(len(order))[:, None]
        )
        return cls(
            terms,
            idf,
            index,
            doc_ids,
            toxic_shares,
            num_neighbours,
            _fit_calibration(votes, toxic_shares),
        )

    def judge(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        counts = _term_counts(batch)
        nearest, cosines = self.index.nearest(tf_idf(counts, self.idf), self.neighbours)
        marker_indices = np.flatnonzero(counts.terms >= FIRST_MARKER)
        names = pa.array(self.terms.marker_names(), pa.string()).take(
            counts.terms[marker_indices] - FIRST_MARKER
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "score": _sigmoid(
                    self.curve[0]
                    + self.curve[1]
                    * _compute_weighted_votes(self.toxic_shares[nearest], cosines)
                ),
                "markers": to_list_array(
                    names, np.searchsorted(marker_indices, counts.offsets)
                ),
                "neighbours": to_struct_list_array(
                    nearest.shape[1] * np.arange(len(batch) + 1),
                    doc_id=self.doc_ids[nearest.ravel()],
                    cosine=cosines.ravel(),
                    toxic_share=self.toxic_shares[nearest.ravel()],
                ),
            }
        )


def _inverse_document_frequencies(counts: DataFrame, terms: MarkerTerms) -> np.ndarray:
    doc_counts = (
        counts.selectExpr("explode(terms) AS term").groupBy("term").count().toArrow()
    )
    frequencies = np.bincount(
        doc_counts["term"].to_numpy(), doc_counts["count"].to_numpy(), len(terms)
    )
    idf = 1 + np.log((1 + frequencies.max()) / (1 + frequencies))
    idf[ANY_MARKER] *= _DENSITY_BOOST
    return idf


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_markers: int = 2_000,
    num_neighbours: int = 10,
) -> DataFrame:
    """Return ``doc_id``, a calibrated ``score``, the ``markers`` found and the nearest ``neighbours`` for each row.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); other values and ids missing from the corpus are ignored. Training
    uses up to ``max_examples`` labelled rows, sampled by hash. If there are none, every score is 0.

    A document's score depends only on its full text. Null text is treated as empty and scored like the shortest
    examples. Neighbour ties are broken deterministically. Duplicate rows get the same result but count as one example.
    """
    if max_examples > MOST_EXAMPLES:
        raise ValueError(f"the index holds at most {MOST_EXAMPLES} examples")
    texts = select_text_bytes(documents)
    valid_labels = (
        labels.filter("int(toxic) IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("max(int(toxic)) = 1 AS toxic"))
    )
    valid_labels = (
        valid_labels.join(texts, "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    sample = F.broadcast(persist_to_shared_folder(valid_labels))
    if sample.isEmpty():
        empty_columns = (
            "CAST(array() AS array<string>) AS markers",
            f"CAST(array() AS {_NEIGHBOURS_TYPE}) AS neighbours",
        )
        return texts.selectExpr("doc_id", "0D AS score", *empty_columns)

    terms = select_terms(texts.join(sample, "doc_id"), max_markers)
    counts = persist_to_shared_folder(
        map_texts(
            texts, terms.count, "doc_id long, terms array<long>, counts array<long>"
        )
    )
    examples = (
        counts.join(sample, "doc_id")
        .dropDuplicates(["doc_id"])
        .toArrow()
        .sort_by("doc_id")
    )
    examples = pa.concat_batches(examples.to_batches())
    classifier = _Jury.of(
        examples, terms, _inverse_document_frequencies(counts, terms), num_neighbours
    )
    schema = f"doc_id long, score double, markers array<string>, neighbours {_NEIGHBOURS_TYPE}"
    return counts.mapInArrow(lambda batches: map(classifier.judge, batches), schema)
