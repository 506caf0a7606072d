"""A positional inverted index over a corpus, with phrase and proximity search. Runs entirely in the JVM."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_min,
    asc_nulls_first,
    col,
    collect_set,
    count_distinct,
    explode,
    first,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    transform,
    translate,
    xxhash64,
)

from overbank.llm.documents import select_keyed_documents, split_at_spaces
from overbank.operators.relational import join_skewed, prefilter_by_keys
from overbank.sources.workspace import Scratch, stage

_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
_POSTINGS_SCHEMA = "term_hash bigint, id bigint, version bigint, position int"
# Tokens are never empty, so the empty string is safe to use as an end-of-document sentinel.
_END_MARKER = ""
_CANDIDATE_KEY = ["phrase_id", "length", "id", "version", "origin"]


def tokenize_terms(text: Column | str) -> Column:
    """Split text into index terms: runs of digits, letters and non-ASCII characters, with A-Z lowercased."""
    return split_at_spaces(
        translate(
            text,
            ascii_uppercase + _SEPARATORS,
            ascii_lowercase + " " * len(_SEPARATORS),
        )
    )


@dataclass(frozen=True)
class PositionalIndex:
    """An inverted index with one posting per word occurrence, stored as Parquet.

    Each input partition becomes one segment sorted by term, so building needs no shuffle, frequent
    terms are spread across all segments, and a lookup reads few pages per segment. Terms are
    stored as 64-bit hashes, which sort and compare much faster than strings.

    Searches take ``phrases`` with a unique ``phrase_id`` and an array of ``terms``, and return
    ``phrase_id``, ``doc_key`` and the zero-based word offsets ``start`` and ``end`` (exclusive).
    All overlapping matches are returned. An empty phrase matches nothing.
    """

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> "PositionalIndex":
        """Index the full ``text`` of every document and write the postings to a new directory."""
        terms = array_append(tokenize_terms("text"), _END_MARKER)
        tokens = select_keyed_documents(docs).select(
            "doc_key.*", posexplode(terms).alias("position", "term")
        )
        postings = tokens.select(
            xxhash64("term").alias("term_hash"), "id", "version", "position"
        )
        postings.sortWithinPartitions("term_hash").write.parquet(
            path, compression="zstd"
        )
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        return cls(spark.read.schema(_POSTINGS_SCHEMA).parquet(path))

    def lookup(self, term: str) -> DataFrame:
        """Return the ``doc_key`` and ``position`` of every occurrence of ``term``."""
        term_postings = self.postings.where(col("term_hash") == xxhash64(lit(term)))
        return term_postings.select(_doc_key(), "position").distinct()

    def document_lengths(self) -> DataFrame:
        """Return ``doc_key`` and ``n_words`` for every indexed document."""
        return self.lookup(_END_MARKER).select(
            "doc_key", col("position").cast("long").alias("n_words")
        )

    def phrase_matches(self, phrases: DataFrame) -> DataFrame:
        """Find all exact phrase matches, where the terms occur consecutively."""
        return self.proximity_matches(phrases, slop=0)

    def proximity_matches(self, phrases: DataFrame, slop: int) -> DataFrame:
        """Find all matches where a phrase's terms occur in order, with at most ``slop`` intervening words in total.

        Candidate start positions are the positions of the phrase's rarest term minus its offset in
        the phrase. The second-rarest term prunes nearly all false positives, so the long posting
        lists of common terms are read only for the remaining documents. If several matches have
        the same start, the shortest is returned.
        """
        if slop < 0:
            raise ValueError("slop must not be negative.")
        with Scratch(phrases.sparkSession) as scratch:
            terms = scratch.stage(self._by_rarity(phrases))
            candidates = scratch.stage(self._origins(terms.where(col("rarity") == 1)))
            second_rarest_terms = terms.where(col("rarity") == least("length", lit(2)))
            filtered_candidates = scratch.stage(
                self._intersect(candidates, second_rarest_terms, slop)
                .select(_CANDIDATE_KEY)
                .distinct()
            )
            hits = self._intersect(filtered_candidates, terms, slop)
            return stage(
                _match_phrases_with_slop(hits, slop)
                if slop
                else _match_exact_phrases(hits)
            )

    def _by_rarity(self, phrases: DataFrame) -> DataFrame:
        """Rank each phrase's terms by ascending corpus frequency, dropping phrases with a term not in the index."""
        hashes = posexplode(transform("terms", lambda term: xxhash64(term))).alias(
            "offset", "term_hash"
        )
        terms = phrases.select("phrase_id", size("terms").alias("length"), hashes)
        term_counts = (
            prefilter_by_keys(self.postings, terms, "term_hash")
            .groupBy("term_hash")
            .count()
        )
        phrase_window = Window.partitionBy("phrase_id").orderBy(
            asc_nulls_first("count"), "offset"
        )
        ranked = join_skewed(terms, term_counts, ["term_hash"], "left").withColumns(
            {
                "rarity": row_number().over(phrase_window),
                "fewest": first("count").over(phrase_window),
            }
        )
        return ranked.where(col("fewest").isNotNull()).drop("count", "fewest")

    def _origins(self, anchor_terms: DataFrame) -> DataFrame:
        postings = prefilter_by_keys(self.postings, anchor_terms, "term_hash").join(
            anchor_terms, "term_hash"
        )
        return (
            postings.withColumn("origin", col("position") - col("offset"))
            .select(_CANDIDATE_KEY)
            .distinct()
        )

    def _intersect(
        self, candidates: DataFrame, terms: DataFrame, slop: int
    ) -> DataFrame:
        """Return the postings of ``terms`` within ``slop`` words of their expected position in each candidate."""
        expected_position = col("origin") + col("offset")
        probes = candidates.join(terms.drop("length"), "phrase_id")
        probes = probes.withColumn(
            "position",
            explode(sequence(expected_position - slop, expected_position + slop)),
        )
        postings = prefilter_by_keys(
            prefilter_by_keys(self.postings, candidates, "id"), terms, "term_hash"
        )
        return probes.join(postings, self.postings.columns).select(
            *_CANDIDATE_KEY, "offset", "position"
        )


def _doc_key() -> Column:
    return struct("id", "version").alias("doc_key")


def _match_exact_phrases(hits: DataFrame) -> DataFrame:
    """Return the candidates where every term occurs at exactly its expected position."""
    hit_counts = hits.groupBy(_CANDIDATE_KEY).agg(
        count_distinct("offset").alias("found")
    )
    return hit_counts.where(col("found") == col("length")).select(
        "phrase_id",
        _doc_key(),
        col("origin").alias("start"),
        (col("origin") + col("length")).alias("end"),
    )


def _match_phrases_with_slop(hits: DataFrame, slop: int) -> DataFrame:
    """Greedily match terms in order from each hit of the first term, keeping matches within the ``slop`` limit."""

    def find_next_position(position: Column, offset: Column) -> Column:
        later_hits = F.filter(
            "hits", lambda hit: (hit["offset"] == offset) & (hit["position"] > position)
        )
        return array_min(later_hits["position"])

    grouped_hits = hits.groupBy(_CANDIDATE_KEY).agg(
        collect_set(struct("offset", "position")).alias("hits")
    )
    starts = grouped_hits.withColumn(
        "start", explode(F.filter("hits", lambda hit: hit["offset"] == 0)["position"])
    )
    last_position = aggregate(
        sequence(lit(0), col("length") - 1), col("start") - 1, find_next_position
    )
    spans = starts.withColumn("end", last_position + 1).where(
        col("end") - col("start") <= col("length") + slop
    )
    return spans.groupBy("phrase_id", _doc_key(), "start").agg(
        F.min("end").alias("end")
    )
