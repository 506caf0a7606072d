"""Helpers for document keys and word tokenization."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    replace,
    split,
    struct,
    transform,
    translate,
    xxhash64,
)

from overbank.sources.workspace import stage

MAX_DOC_ID = 2**63 - 1

_OTHER_WHITE_SPACE = "\t\n\v\f\r"


def document_key(docs: DataFrame) -> Column:
    """Build a non-null key that sorts documents by ``doc_id``, with null IDs last.

    The key includes a hash of the text to distinguish rows with the same or a null ID.
    Only duplicate rows share a key.
    """
    doc_id = docs["doc_id"].cast("long")
    return struct(
        coalesce(doc_id, lit(MAX_DOC_ID)).alias("id"),
        xxhash64(doc_id, docs["text"]).alias("version"),
    )


def select_keyed_documents(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only ``doc_id``, ``doc_key``, ``text`` (empty if null) and ``extra_cols`` to avoid name collisions."""
    text = coalesce("text", lit("")).alias("text")
    return docs.select(
        col("doc_id").cast("long"),
        document_key(docs).alias("doc_key"),
        text,
        *extra_cols
    )


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``row_id``, even to duplicate rows, and materialise it so that task retries cannot change it."""
    return stage(
        df.withColumn("row_id", monotonically_increasing_id()), compression="zstd"
    )


def exclude_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Remove documents whose key matches a ``doc_key`` in ``excluded_keys``, preserving all columns."""
    return docs.join(
        excluded_keys, document_key(docs) == excluded_keys["doc_key"], "left_anti"
    )


def lower_ascii(text: Column | str) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def tokenize_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null text yields an empty array."""
    for character in _OTHER_WHITE_SPACE:
        text = replace(text, lit(character), lit(" "))
    return split_at_spaces(text)


def split_at_spaces(text: Column) -> Column:
    """Split on spaces and drop empty tokens.

    A single-character delimiter avoids regex matching, which would otherwise dominate the cost.
    """
    return array_remove(split(coalesce(text, lit("")), " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it for every element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]
