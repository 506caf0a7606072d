"""Look up corpus-wide aggregates for word windows without creating a Spark row per window.

Documents are partitioned into *blocks* of a few megabytes, and windows are assigned to *shards* by
fingerprint. A block sends each shard one request row, whose arrays hold its distinct windows. The
shard responds in the same order, and the responses are cogrouped with the block. Each window thus
costs a few bytes of shuffle and is sent only once per block, regardless of its frequency.

Blocks are hash-partitioned and their windows are sorted, so a task that is retried after
executor loss produces identical output.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod

from overbank.llm.documents import select_keyed_documents
from overbank.llm.word_windows import group_into_lists, lengths_to_offsets, split_words

BLOCK_BYTES = 2 << 20
_BYTES_PER_ROW = 64
_BLOCKS_PER_SHARD = 4


@dataclass(frozen=True)
class TextBlocks:
    """Documents partitioned into blocks. Block and shard counts scale with the corpus to bound task memory."""

    rows: DataFrame
    shard_count: int

    @classmethod
    def deal(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> "TextBlocks":
        keyed_docs = select_keyed_documents(docs)
        total_bytes = (
            keyed_docs.select(F.sum(octet_length("text") + _BYTES_PER_ROW)).first()[0]
            or 0
        )
        block_count = max(
            math.ceil(total_bytes / block_bytes),
            2 * docs.sparkSession.sparkContext.defaultParallelism,
        )
        block_id = pmod("doc_key.version", lit(block_count)).cast("int")
        return cls(
            keyed_docs.withColumn("block", block_id),
            math.ceil(block_count / _BLOCKS_PER_SHARD),
        )

    def ask(
        self, build_requests: Callable[[pa.Table], pa.Table], fields: str
    ) -> DataFrame:
        """Apply ``build_requests`` to each block. It should create its rows with ``build_shard_requests``."""
        return self.rows.groupBy("block").applyInArrow(
            build_requests, message_schema(fields)
        )

    def resume(
        self,
        responses: DataFrame,
        process_block: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``process_block`` with each block and its responses, sorted in request order."""

        def sort_and_process(block: pa.Table, block_responses: pa.Table) -> pa.Table:
            return process_block(block, block_responses.sort_by("shard"))

        aliased_responses = responses.toDF(*responses.columns)
        return (
            self.rows.groupBy("block")
            .cogroup(aliased_responses.groupBy("block"))
            .applyInArrow(sort_and_process, schema)
        )


def process_shard_requests(
    requests: DataFrame, handler: Callable[[pa.Table], pa.Table], fields: str
) -> DataFrame:
    """Apply ``handler`` to each shard's requests. It should create its rows with ``build_block_responses``."""
    return requests.groupBy("shard").applyInArrow(handler, message_schema(fields))


def message_schema(fields: str) -> str:
    return f"block int, shard int, {fields}"


def tokenize_block(block: pa.Table, lower: bool = False) -> pa.ListArray:
    texts = block["text"].combine_chunks()
    return split_words(pc.ascii_lower(texts) if lower else texts)


def build_shard_requests(
    block: pa.Table, **columns: tuple[np.ndarray, np.ndarray]
) -> pa.Table:
    """Build one request row per shard that has values. Each column is ``(shard_ids, values)``, sorted by shard."""
    shards = np.unique(
        np.concatenate(
            [
                shard_ids[np.diff(shard_ids, prepend=-1) > 0]
                for shard_ids, _ in columns.values()
            ]
        )
    )
    list_columns = {
        name: group_into_lists(np.searchsorted(shards, shard_ids), values, len(shards))
        for name, (shard_ids, values) in columns.items()
    }
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(shards)),
            "shard": shards,
            **list_columns,
        }
    )


def build_block_responses(
    requests: pa.Table, reference_column: str, **columns: np.ndarray
) -> pa.Table:
    """Build one response row per request, splitting values into lists of the same lengths as ``reference_column``."""
    offsets = lengths_to_offsets(
        pc.list_value_length(requests[reference_column]).to_numpy()
    ).astype(np.int32)
    list_columns = {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in columns.items()
    }
    return pa.table(
        {"block": requests["block"], "shard": requests["shard"], **list_columns}
    )


def flatten_column(messages: pa.Table, name: str) -> np.ndarray:
    """Flatten a list column into a single NumPy array."""
    return messages[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
