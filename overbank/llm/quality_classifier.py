"""Score documents for quality with a conditional random field over their lines."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, crc32, size, xxhash64

from overbank.llm.crf import LinearChainCrf
from overbank.llm.line_features import (
    FEATURE_COUNT,
    Lines,
    get_chain_positions,
    add_neighbour_features,
)
from overbank.llm.text_blocks import flatten_column
from overbank.llm.word_windows import group_into_lists, lengths_to_offsets
from overbank.operators.relational import first_per_key, with_non_null_columns

_PREDICTION_SCHEMA = (
    "struct<score: double, line_numbers: array<int>, line_scores: array<double>>"
)
_MODEL_SCHEMA = "weights array<double>, bias double, transitions array<array<double>>"
_SLICE_BYTES = 1 << 20
_DOCUMENTS_PER_CHAIN = 4


@dataclass(frozen=True)
class QualityModel:
    crf: LinearChainCrf

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 4000,
        max_lines: int = 100_000,
        l2: float = 10.0,
        steps: int = 60,
    ) -> "QualityModel":
        """Train on the documents whose ``quality`` in ``labels`` is 0 or 1.

        The training set is sampled by id hash and capped at ``max_documents`` complete documents and
        ``max_lines`` lines. Each line inherits its document's label. Several consecutive documents are
        concatenated into one chain so that the model also sees transitions between good and bad lines.

        Null ids, null labels and ids with conflicting labels are ignored, and texts are deduplicated
        by id. With no training data, the model classifies every line as good.
        """
        mean_labels = (
            labels.where(col("quality").isin(0, 1))
            .groupBy("doc_id")
            .agg(avg("quality").alias("label"))
        )
        texts = docs.select("doc_id", "text").where(col("text").rlike(r"\S"))
        valid_labels = mean_labels.where(col("label").isin(0, 1)).join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
        sort_keys = [xxhash64("doc_id"), "doc_id"]
        sampled_docs = texts.join(
            broadcast(valid_labels.orderBy(*sort_keys).limit(max_documents)), "doc_id"
        )

        features = _make_batched_udf(_extract_flat_features, "array<float>")("text")
        doc_features = with_non_null_columns(
            first_per_key(sampled_docs, ["doc_id"], ["text"]), {"features": features}
        ).drop("text")
        n_lines = size("features") / FEATURE_COUNT
        with_running_total = doc_features.where(n_lines <= max_lines).withColumn(
            "lines", F.sum(n_lines).over(Window.orderBy(*sort_keys))
        )
        sample = (
            with_running_total.where(col("lines") <= max_lines)
            .toArrow()
            .sort_by("lines")
        )
        if not sample.num_rows:
            return cls(
                LinearChainCrf(np.zeros(3 * FEATURE_COUNT), 10.0, np.zeros((2, 2)))
            )

        row_ids = pc.list_parent_indices(
            sample["features"].combine_chunks()
        ).to_numpy()[::FEATURE_COUNT]
        chain_ids = row_ids // _DOCUMENTS_PER_CHAIN
        inputs = add_neighbour_features(
            flatten_column(sample, "features").reshape(-1, FEATURE_COUNT), chain_ids
        )
        line_labels = sample["label"].to_numpy().astype(np.int64)[row_ids]
        return cls(
            LinearChainCrf.fit(
                inputs, line_labels, get_chain_positions(chain_ids), l2, steps
            )
        )

    def judge(self, text: Column | str) -> Column:
        """Return a struct of the text's ``score`` and the ``line_numbers`` and ``line_scores`` of its non-blank lines.

        A line's score is its forward-backward marginal probability of being good; 0.5 or more counts as
        good. The text's score is the length-weighted mean of its line scores. It depends only on the
        text, which is not truncated. Null, empty and blank texts score 0.
        """
        crf = self.crf

        def predict_batch(texts: pa.Array) -> pa.Array:
            lines, n_texts = Lines.of(texts), len(texts)
            line_scores = crf.marginals(
                add_neighbour_features(lines.features, lines.row),
                get_chain_positions(lines.row),
            )
            total_chars = np.maximum(np.bincount(lines.row, lines.chars, n_texts), 1)
            score = np.minimum(
                np.bincount(lines.row, line_scores * lines.chars, n_texts)
                / total_chars,
                1,
            )
            line_numbers = group_into_lists(
                lines.row, lines.number.astype(np.int32), n_texts
            )
            fields = {
                "score": score,
                "line_numbers": line_numbers,
                "line_scores": group_into_lists(lines.row, line_scores, n_texts),
            }
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        return _make_batched_udf(predict_batch, _PREDICTION_SCHEMA)(text)

    def keep_good(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Keep rows whose ``text`` scores at least ``threshold``. Preserves columns and duplicates; does not shuffle."""
        return docs.where(self.judge(docs["text"])["score"] >= threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        row = (self.crf.weights.tolist(), self.crf.bias, self.crf.transitions.tolist())
        spark.createDataFrame([row], _MODEL_SCHEMA).coalesce(1).write.json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        weights, bias, transitions = spark.read.schema(_MODEL_SCHEMA).json(path).first()
        return cls(LinearChainCrf(np.array(weights), bias, np.array(transitions)))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the deterministic 25% holdout set. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def _extract_flat_features(texts: pa.Array) -> pa.Array:
    lines = Lines.of(texts)
    return group_into_lists(
        np.repeat(lines.row, FEATURE_COUNT), lines.features.ravel(), len(texts)
    )


def _make_batched_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``func`` on chunks of about ``_SLICE_BYTES``, regardless of Spark's batch size."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunk_ids = (
            lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
            // _SLICE_BYTES
        )
        bounds = [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(texts)]
        return pa.concat_arrays(
            [func(texts[start:end]) for start, end in zip(bounds, bounds[1:])]
        )

    return arrow_udf(apply_in_chunks, return_type)
