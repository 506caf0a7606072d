"""Allow or block pages using host and path prefix rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    left,
    length,
    lit,
    max_by,
    regexp_extract,
    split,
    struct,
)

from overbank.llm.bloom import BlockedBloomFilter
from overbank.llm.documents import lower_ascii
from overbank.operators.relational import join_skewed
from overbank.sources.workspace import stage

RULE_ACTIONS = ("allow", "block")
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def canonicalise_url(url: Column | str) -> dict[str, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path``, dropping the scheme, query and fragment."""
    url_text = coalesce(url, lit(""))
    return {
        "host": lower_ascii(regexp_extract(url_text, _HOST_AND_PATH_PATTERN, 1)),
        "path": regexp_extract(url_text, _HOST_AND_PATH_PATTERN, 2),
    }


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    unlisted: str = "allow",
    bits_per_rule: int = 16,
    max_filter_bytes: int = 32 << 20,
) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, the matched ``rule`` and the ``verdict`` for each page.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if its
    path is a prefix of the page's path. The longest matching rule applies, with ties broken by the
    longer host. Unmatched pages get a null rule and the verdict given by ``unlisted``.

    Each URL is expanded into lookup keys of the host and path sizes used by the rules, and the keys are
    probed in a Bloom filter of the rules. Only that filter, of at most ``max_filter_bytes``, is broadcast.
    The few candidates are then verified with a hash join, so verdicts are exact for any number of rules.

    A URL that is null or lacks ``://`` has an empty host and path; long URLs are not truncated. Every
    row gets a result, including duplicates and rows with a null id. Rules without a host or a valid
    verdict are ignored, a null path matches every path, and ``block`` takes precedence when a rule is
    listed with both verdicts. Either table may be empty. Other columns are ignored.
    """
    if unlisted not in RULE_ACTIONS:
        raise ValueError(f"unlisted must be one of {RULE_ACTIONS}.")
    canonical_rules = stage(_canonicalise_rules(rules))
    bloom = BlockedBloomFilter.build(
        canonical_rules, "cut", bits_per_rule, max_filter_bytes
    )
    urls = pages.select("page_id", "url").withColumns(canonicalise_url("url"))

    candidates = bloom.possible_hits(
        _generate_lookup_keys(urls.select("host", "path").distinct(), canonical_rules),
        "cut",
    )
    matches = candidates.join(canonical_rules.hint("shuffle_hash"), "cut").withColumn(
        "rule", concat("cut.host", "cut.path")
    )
    longest_match = max_by(
        struct("rule", "verdict"), struct(length("rule"), length("cut.host"))
    )
    decisions = matches.groupBy("host", "path").agg(longest_match.alias("decision"))
    return join_skewed(urls, decisions, ["host", "path"], "left").select(
        *urls.columns,
        "decision.rule",
        coalesce("decision.verdict", lit(unlisted)).alias("verdict"),
    )


def _canonicalise_rules(rules: DataFrame) -> DataFrame:
    lookup_key = struct(
        lower_ascii("host").alias("host"), coalesce("path", lit("")).alias("path")
    )
    valid_rules = rules.where((col("host") != "") & col("verdict").isin(*RULE_ACTIONS))
    return valid_rules.groupBy(lookup_key.alias("cut")).agg(
        F.max("verdict").alias("verdict")
    )


def _label_count(host_column: str) -> Column:
    return F.size(split(host_column, r"\."))


def _generate_lookup_keys(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Generate each URL's host suffixes and path prefixes, limited to the sizes that occur in the rules."""
    label_counts, path_lengths = rules.select(
        collect_set(_label_count("cut.host")), collect_set(length("cut.path"))
    ).first()

    def explode_sizes(sizes: list[int], limit_column: str) -> Column:
        return explode(
            F.filter(
                lit(sizes).cast("array<int>"), lambda size: size <= col(limit_column)
            )
        )

    urls_with_sizes = urls.withColumns(
        {"labels": _label_count("host"), "length": length("path")}
    )
    exploded = urls_with_sizes.withColumn(
        "labels", explode_sizes(label_counts, "labels")
    )
    exploded = exploded.withColumn("length", explode_sizes(path_lengths, "length"))
    suffix = expr("substring_index(host, '.', -labels)")
    prefix = left("path", "length")
    return exploded.select(
        "host", "path", struct(suffix.alias("host"), prefix.alias("path")).alias("cut")
    )
