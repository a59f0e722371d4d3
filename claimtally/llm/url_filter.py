"""URL classification by host and path rules, falling back to a weighted vocabulary when no rule matches.

Rows are classified independently, so duplicate rows get identical verdicts and empty input gives empty output.
A URL that is null or has no ``://`` has an empty host and path and matches no rule, but its full text is still
searched for terms. Input columns pass through, except that result columns replace any with the same name.
"""

import string
from collections.abc import Callable, Collection, Iterable, Mapping
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    greatest,
    length,
    lit,
    regexp_extract,
    size,
    split,
    startswith,
    struct,
    substring_index,
    translate,
    when,
)

from claimtally.llm.batches import map_texts
from claimtally.llm.tables import literal_table
from claimtally.operators.joins import skew_aware_join
from claimtally.workspace import materialize

# Terms that indicate adult, gambling or pirated content on their own.
STRICT_TERMS = (
    "porn",
    "porno",
    "xxx",
    "hentai",
    "camgirl",
    "camgirls",
    "sexcam",
    "onlinecasino",
    "warez",
    "keygen",
)

# Terms that also have legitimate uses, weighted by how strongly they indicate such content or spam.
SOFT_TERMS = {
    **dict.fromkeys(
        ("adult", "sex", "nude", "erotic", "escort", "fetish", "nsfw"), 1.5
    ),
    **dict.fromkeys(
        ("casino", "poker", "slots", "jackpot", "betting", "roulette"), 1.5
    ),
    **dict.fromkeys(("pills", "viagra", "cialis", "payday", "torrent"), 1.5),
    **dict.fromkeys(
        ("bet", "lottery", "dating", "webcam", "pharmacy", "replica", "crack", "loans"),
        1.0,
    ),
    **dict.fromkeys(
        ("x", "hot", "girls", "win", "bonus", "cash", "cheap", "free", "buy"), 0.5
    ),
}

RULES_PER_LIST = 256

_RESULT_COLUMNS = (
    "host",
    "path",
    "rule",
    "verdict",
    "n_strict",
    "n_soft",
    "soft_weight",
    "terms",
)
_HITS_TYPE = pa.struct(
    {
        "n_strict": pa.int32(),
        "n_soft": pa.int32(),
        "soft_weight": pa.float64(),
        "terms": pa.list_(pa.string()),
    }
)


class Vocabulary(NamedTuple):
    """Terms and thresholds for blocking URLs.

    A URL is blocked if it contains any strict term, or at least ``min_soft_terms`` distinct soft terms with a total
    weight of at least ``min_soft_weight``.
    """

    strict: Collection[str] = STRICT_TERMS
    soft: Mapping[str, float] = SOFT_TERMS
    min_soft_terms: int = 2
    min_soft_weight: float = 2.0


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a rules DataFrame from a short list of ``(verdict, host, path)`` tuples."""
    rows = [
        {"verdict": verdict, "host": host, "path": path}
        for verdict, host, path in rules
    ]
    return literal_table(spark, rows, "verdict string, host string, path string")


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def match_vocabulary(url: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a struct of a URL's distinct ``terms``, the counts ``n_strict`` and ``n_soft``, and ``soft_weight``.

    URLs are percent-decoded and matched case-insensitively. A term must not be adjacent to a letter, so ``essex``
    has no matches.
    """
    strict_terms = {term.lower() for term in vocabulary.strict}
    soft_weights = {term.lower(): weight for term, weight in vocabulary.soft.items()}

    def build_matcher() -> Callable[[pa.Array], pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in strict_terms | soft_weights.keys():
            automaton.add_word(term, term)
        automaton.make_automaton()

        def match_terms(text: str) -> tuple:
            text = f" {unquote(text).lower()} "
            matches = automaton.iter(text) if len(automaton) else ()
            terms = {
                term
                for end, term in matches
                if not (text[end - len(term)].isalpha() or text[end + 1].isalpha())
            }
            weights = [soft_weights[term] for term in sorted(terms - strict_terms)]
            return len(terms & strict_terms), len(weights), sum(weights), sorted(terms)

        return lambda urls: pa.array(map(match_terms, urls.to_pylist()), _HITS_TYPE)

    return map_texts(
        url,
        build_matcher,
        "n_strict int, n_soft int, soft_weight double, terms array<string>",
    )


def _match_rules_by_scan(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching rule as ``offer`` by scanning an array of all rules for the row's host ``suffix``."""
    rule_lists_df = rules.groupBy("suffix").agg(collect_set("rule").alias("rules"))
    joined_df = skew_aware_join(
        urls, rule_lists_df, "suffix", "left", split_left=["salt"]
    )
    matching_rules = F.filter("rules", lambda rule: startswith("path", rule["path"]))
    return joined_df.withColumn("offer", array_max(matching_rules)).drop("rules")


def _match_rules_by_prefix_lookup(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching rule as ``offer`` for hosts with many rules.

    Each URL path is truncated to each of its host's rule path lengths, and the prefixes are used as join keys.
    """
    lengths_df = rules.groupBy("suffix").agg(
        collect_set(length("rule.path")).alias("lengths")
    )
    prefix_rules_df = rules.groupBy(struct("suffix", "rule.path").alias("start")).agg(
        F.max("rule").alias("rule")
    )
    keyed_df = urls.withColumn("place", struct("suffix", "path"))
    paths_df = skew_aware_join(
        keyed_df.select("suffix", "place"), lengths_df, "suffix", split_left=["place"]
    ).distinct()
    prefixes_df = paths_df.withColumn(
        "n", explode(expr("filter(lengths, n -> n <= length(place.path))"))
    ).selectExpr("place", "struct(suffix, left(place.path, n) AS path) AS start")
    matches_df = skew_aware_join(
        prefixes_df, prefix_rules_df, "start", split_left=["place"]
    )
    best_matches_df = materialize(
        matches_df.groupBy("place").agg(F.max("rule").alias("offer"))
    )
    return skew_aware_join(
        keyed_df, best_matches_df, "place", "left", split_left=["salt"]
    ).drop("place")


def _with_best_rule(
    urls: DataFrame, rules: DataFrame, rules_per_list: int
) -> DataFrame:
    """Add the longest matching rule as ``best``. Rules are joined in one pass per host depth (number of DNS labels)."""
    host = _ascii_lower("host")
    path = coalesce("path", lit(""))
    lengths = length(concat(host, path)).alias("length"), length(host).alias(
        "host_length"
    )
    rule = struct(*lengths, "verdict", host.alias("host"), path.alias("path"))
    ranked_df = rules.filter("host != ''").select(
        host.alias("suffix"), rule.alias("rule")
    )
    skewed_hosts_df = (
        ranked_df.groupBy("suffix").count().filter(col("count") > rules_per_list)
    )
    rules_by_matcher = {_match_rules_by_scan: ranked_df}
    if not skewed_hosts_df.isEmpty():
        counted_df = materialize(
            skew_aware_join(
                ranked_df, skewed_hosts_df, "suffix", "left", split_left=["rule"]
            )
        )
        rules_by_matcher = {
            _match_rules_by_prefix_lookup: counted_df.filter("count > 0"),
            _match_rules_by_scan: counted_df.filter("count IS NULL"),
        }

    depth = size(split("suffix", r"\."))
    urls = urls.withColumn("best", lit(None).cast(ranked_df.schema["rule"].dataType))
    for matcher, rule_subset_df in rules_by_matcher.items():
        for (n_labels,) in rule_subset_df.select(depth).distinct().collect():
            suffixes_df = urls.withColumn(
                "suffix", substring_index("host", ".", -n_labels)
            )
            matched_df = matcher(suffixes_df, rule_subset_df.filter(depth == n_labels))
            urls = matched_df.withColumn("best", greatest("best", "offer")).drop(
                "suffix", "offer"
            )
    return urls


def classify_urls(
    pages_df: DataFrame,
    rules: DataFrame,
    vocabulary: Vocabulary = Vocabulary(),
    rules_per_list: int = RULES_PER_LIST,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and term counts to a DataFrame with ``page_id`` and ``url``.

    ``rules`` is a DataFrame of any size with ``host``, ``path`` and a ``verdict`` of ``allow`` or ``block``. A rule
    matches its host and all subdomains if its path is a prefix of the URL's path. The longest rule takes precedence,
    with ties broken by the longer host, then by ``block``. The host is everything between ``://`` and the path, with
    ASCII letters lowercased. If a host has more than ``rules_per_list`` rules, they are never collected into a single
    row; this setting does not affect verdicts.
    """
    url_pattern = r"://([^/?#]*)([^?#]*)"
    url = coalesce("url", lit(""))
    urls = pages_df.drop(*_RESULT_COLUMNS).select(
        struct("*").alias("row"),
        F.hash("page_id", "url").alias("salt"),
        _ascii_lower(regexp_extract(url, url_pattern, 1)).alias("host"),
        regexp_extract(url, url_pattern, 2).alias("path"),
    )
    matched_df = _with_best_rule(urls, rules, rules_per_list).withColumn(
        "hits", match_vocabulary("row.url", vocabulary)
    )
    meets_soft_thresholds = (col("hits.n_soft") >= vocabulary.min_soft_terms) & (
        col("hits.soft_weight") >= vocabulary.min_soft_weight
    )
    fallback_verdict = when(
        (col("hits.n_strict") > 0) | meets_soft_thresholds, "block"
    ).otherwise("allow")
    return matched_df.select(
        "row.*",
        "host",
        "path",
        concat("best.host", "best.path").alias("rule"),
        coalesce("best.verdict", fallback_verdict).alias("verdict"),
        "hits.*",
    )
