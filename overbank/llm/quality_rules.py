"""Rule-based cleaning: compute text metrics, remove per-host boilerplate, and reject texts with too little left.

Everything runs in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from overbank.llm.documents import select_keyed_documents, let, tokenize_words
from overbank.operators.relational import join_skewed
from overbank.sources.workspace import Scratch, stage

_WORD_CHARACTER_PATTERN = r"[^\x20\x09-\x0D]"
_SYMBOL_PATTERN = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityThresholds:
    # A document fails if it has too few words, or too high a percentage of them in repeated n-grams.
    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    # A line is boilerplate if its document frequency within a host exceeds both of these limits.
    max_line_documents: int = 5
    max_line_share: float = 0.005
    # A line in more of a host's documents than this is boilerplate, regardless of the host's size.
    line_documents_ceiling: int = 1000
    # A document is flagged depleted if boilerplate removal drops a higher percentage of words, or leaves under min_words.
    max_removed_percent: int = 70


def apply_quality_rules(
    docs: DataFrame,
    host: Column | str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute metrics, cleaned text and quality flags for every row of ``docs``. ``host`` identifies its site.

    Returns ``doc_id`` and:

    - the metrics ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that
      duplicate an earlier one), ``n_repeat_words`` and the resulting ``base_failed`` flag;
    - ``removed_lines`` (zero-based), ``n_removed_words`` and the ``clean_text`` without those lines;
    - ``depleted`` (too little is left after boilerplate removal), and ``kept`` if neither flag is set.

    Line matching ignores case, punctuation, whitespace and numeric values. Exact duplicates count as
    one document, so that a frequently crawled page is not mistaken for boilerplate.

    Null and empty texts have no words and fail. Long texts are not truncated. Blank lines are preserved.
    Documents with a null host are grouped as one host. Each row is evaluated on its own text and host,
    even if its id is null or duplicated. Empty input produces empty output. Other columns are ignored.
    """
    keyed_docs = select_keyed_documents(
        docs, (col(host) if isinstance(host, str) else host).alias("host")
    )
    keyed_docs = keyed_docs.select(
        "doc_id",
        "text",
        xxhash64("host").alias("host"),
        xxhash64("text").alias("content"),
    )
    # Compute metrics before the join so that the text is only shuffled if clean_text is selected.
    with_metrics = keyed_docs.select(
        "*", inline(array(_compute_text_metrics(col("text"), limits.repeat_window)))
    )
    joined = with_metrics.join(
        _find_boilerplate(keyed_docs, limits), ["host", "content"], "left"
    ).fillna(0, "n_removed_words")
    joined = joined.withColumn("removed_lines", coalesce("removed_lines", array()))

    n_words = col("n_words")
    n_removed = col("n_removed_words")
    failed = (n_words < limits.min_words) | (
        100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    )
    too_few_remaining = (n_words - n_removed < limits.min_words) | (
        100 * n_removed > limits.max_removed_percent * n_words
    )
    depleted = (n_removed > 0) & too_few_remaining
    clean_text = _remove_lines(col("text"), col("removed_lines"))
    output_cols = {
        "clean_text": clean_text,
        "base_failed": failed,
        "depleted": depleted,
        "kept": ~failed & ~depleted,
    }
    return joined.withColumns(output_cols).drop("text", "host", "content")


def normalise_line(line: Column) -> Column:
    """Lowercase the line, keep only letters and numbers, and replace each number with 0."""
    return regexp_replace(
        regexp_replace(lower(line), r"[^\p{L}\p{M}\p{N}]+", ""), r"\p{N}+", "0"
    )


def _find_boilerplate(docs: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the boilerplate line numbers and their word count for each host and content hash that has any."""
    exploded = docs.select(
        "host", "content", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    hashed = exploded.where(col("line").rlike(_WORD_CHARACTER_PATTERN)).select(
        "host",
        "content",
        "line_no",
        xxhash64(normalise_line(col("line"))).alias("line_hash"),
        size(tokenize_words("line")).alias("n_words"),
    )
    with Scratch(docs.sparkSession) as scratch:
        lines = scratch.stage(hashed)
        # Distinct counts first partition by content hash too, so no single task receives an entire host or line.
        line_counts = lines.groupBy("host", "line_hash").agg(
            count_distinct("content").alias("documents")
        )
        host_counts = lines.groupBy("host").agg(
            count_distinct("content").alias("host_documents")
        )
        max_frequency = least(
            limits.max_line_share * col("host_documents"),
            lit(limits.line_documents_ceiling),
        )
        candidates = join_skewed(
            line_counts.where(col("documents") > limits.max_line_documents),
            host_counts,
            ["host"],
        )
        boilerplate = scratch.stage(
            candidates.where(col("documents") > max_frequency).select(
                "host", "line_hash"
            )
        )

        removed = lines.join(boilerplate, ["host", "line_hash"], "left_semi").distinct()
        line_numbers = sort_array(collect_list("line_no")).alias("removed_lines")
        return stage(
            removed.groupBy("host", "content").agg(
                line_numbers, F.sum("n_words").alias("n_removed_words")
            )
        )


def _compute_text_metrics(text: Column, repeat_window: int) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER_PATTERN)
    )

    def build_metrics(words: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let(
                non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
            ),
            "n_repeat_words": when(
                size(words) > repeat_window,
                _count_repeated_ngram_words(words, repeat_window),
            ).otherwise(0),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    return let(tokenize_words(text), build_metrics)


def _count_repeated_ngram_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams that occur more than once. Sorting keeps this near-linear in text length."""

    def find_repeated_starts(sorted_entries: Column) -> Column:
        def has_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                get(sorted_entries, index - 1)["window"],
                get(sorted_entries, index + 1)["window"],
            )

        return sort_array(F.filter(sorted_entries, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, index: least(start - get(starts, index - 1), lit(ngram_size)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    def build_entry(start: Column) -> Column:
        # Inside a lambda, slice() would copy the entire word array for every n-gram.
        ngram = concat_ws(
            " ", *(get(words, start + offset) for offset in range(ngram_size))
        )
        return struct(ngram.alias("window"), start.alias("start"))

    ngram_count = size(words) - ngram_size + 1
    entries = transform(sequence(lit(0), ngram_count - 1), build_entry)
    # Most texts have no repeated n-grams, which the hashes show without materialising the n-grams.
    may_repeat = (
        size(array_distinct(F.slice(_window_hashes(words, ngram_size), 1, ngram_count)))
        < ngram_count
    )
    return when(
        may_repeat,
        let(let(sort_array(entries), find_repeated_starts), count_covered_words),
    ).otherwise(0)


def _window_hashes(words: Column, ngram_size: int) -> Column:
    """Hash the n-gram starting at each word by recursively combining the hashes of its two halves."""
    if ngram_size == 1:
        return words

    def combine_halves(half_hashes: Column) -> Column:
        shifted = F.slice(half_hashes, ngram_size // 2 + 1, size(half_hashes))
        return zip_with(half_hashes, shifted, lambda left, right: xxhash64(left, right))

    return let(_window_hashes(words, ngram_size - ngram_size // 2), combine_halves)


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda line_no: get(lines, line_no)), "\n"
        )

    return let(split(text, "\n"), join_remaining_lines)
