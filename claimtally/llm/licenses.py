"""License detection using MinHash LSH over sliding windows, with exact containment verification.

Templates are indexed by their *fragments*, short sequences of shingles. Windows overlap so that every such sequence
in a text is fully contained in one of them. The Jaccard similarity of window and fragment is then at least
fragment / window, and the number of bands is chosen for that worst case. Each candidate gives an estimated start
position for the template, and the passage there must contain enough of the template's shingles. All of this runs
map-side in native Spark expressions; only verified matches are shuffled.

Case, punctuation and line breaks are ignored. Null and empty texts have no licenses, and long texts are not
truncated. The result has one row per ``doc_id``, including null, so duplicate rows count once. When matches overlap,
the best one is kept, or all of them on a tie. Other columns are never read, and empty input produces no rows.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_position,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from claimtally.errors import ConfigurationError
from claimtally.llm.license_texts import TEMPLATES
from claimtally.llm.tables import literal_table
from claimtally.operators.columns import with_columns_evaluated_once

# Maximum total template characters per scan, which bounds the size of the broadcast index.
_CHARACTERS_PER_SCAN = 200_000


class Settings(NamedTuple):
    """License scan parameters.

    ``window`` and ``fragment`` are measured in shingles. ``recall`` is the minimum probability of retrieving one
    intact fragment. The defaults detect templates of three or more words. Longer templates have many fragments, and
    retrieving any one of them is sufficient.
    """

    shingle_words: int = 2
    window: int = 4
    fragment: int = 2
    hashes_per_band: int = 2
    recall: float = 0.999
    min_containment: float = 0.8

    @property
    def bands(self) -> int:
        """The minimum number of LSH bands needed to reach the target recall."""
        collision_prob = (self.fragment / self.window) ** self.hashes_per_band
        return (
            math.ceil(math.log1p(-self.recall) / math.log1p(-collision_prob))
            if collision_prob < 1
            else 1
        )


def _with_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with ``shingles``, an ordered array of lowercase n-grams of ``width`` words."""
    words = regexp_extract_all(
        lower(coalesce("text", lit(""))), lit(r"[\p{L}\p{N}]+"), 0
    )
    n_shingles = greatest(size("words") - width + 1, lit(0))
    shifted = (F.slice("words", offset + 1, n_shingles) for offset in range(width))
    shingles = reduce(
        lambda acc, word: zip_with(acc, word, lambda a, b: concat(a, lit(" "), b)),
        shifted,
    )
    return (
        with_columns_evaluated_once(texts, words=words)
        .withColumn("shingles", shingles)
        .drop("text", "words")
    )


def _compute_lsh_bands(
    shingled: DataFrame, length: int, stride: int, settings: Settings
) -> DataFrame:
    """Return one row per band and window of ``length`` shingles, with its offset ``place`` and MinHash ``band_key``."""
    last_index = size("shingles") - 1
    starts = when(
        last_index + 1 >= settings.fragment,
        sequence(lit(0), last_index + 1 - settings.fragment, lit(stride)),
    )
    windows = shingled.withColumn("place", explode(starts))
    hash_cols = {
        f"code{i}": xxhash64(col("shingles")[least(col("place") + i, last_index)])
        for i in range(length)
    }
    banded = with_columns_evaluated_once(windows, **hash_cols).withColumn(
        "band", explode(lit(list(range(settings.bands))))
    )

    def min_hash(hash_index: int) -> Column:
        seed = col("band") * settings.hashes_per_band + hash_index
        hashes = [xxhash64(col(col_name).bitwiseXOR(seed)) for col_name in hash_cols]
        return least(*hashes) if length > 1 else hashes[0]

    band_key = xxhash64(*map(min_hash, range(settings.hashes_per_band)))
    return banded.select(*shingled.columns, "place", band_key.alias("band_key"))


def _batch_templates(templates: Mapping[str, Sequence[str]]) -> Iterator[list[dict]]:
    """Yield the templates in batches small enough to broadcast."""
    batch, remaining_chars = [], _CHARACTERS_PER_SCAN
    for name, texts in templates.items():
        for text in texts:
            if len(text) > _CHARACTERS_PER_SCAN:
                raise ConfigurationError(
                    f"a template of {name} has over {_CHARACTERS_PER_SCAN} characters"
                )
            if len(text) > remaining_chars:
                yield batch
                batch, remaining_chars = [], _CHARACTERS_PER_SCAN
            batch.append({"template": len(batch), "license": name, "text": text})
            remaining_chars -= len(text)
    yield batch


def _match_templates(
    docs: DataFrame, template_batch: list[dict], settings: Settings
) -> DataFrame:
    """Return ``doc_id``, ``license``, ``containment``, template ``length`` and ``start`` for each verified match."""
    raw_templates = literal_table(
        docs.sparkSession, template_batch, "template int, license string, text string"
    )
    templates = _with_shingles(raw_templates, settings.shingle_words)
    if short_template := templates.filter(size("shingles") < settings.fragment).first():
        raise ConfigurationError(
            f"a template of {short_template.license} is shorter than a fragment"
        )
    lsh_index = _compute_lsh_bands(
        templates, settings.fragment, 1, settings
    ).selectExpr(
        "band_key",
        "template",
        "place AS offset",
        f"slice(shingles, place + 1, {settings.fragment}) AS fragment",
    )
    template_shingles = templates.selectExpr(
        "template",
        "license",
        "array_distinct(shingles) AS wanted",
        "size(shingles) AS length",
    )

    shingled = _with_shingles(docs.select("doc_id", "text"), settings.shingle_words)
    windows = _compute_lsh_bands(
        shingled, settings.window, settings.window - settings.fragment + 1, settings
    )
    window = F.slice("shingles", col("place") + 1, settings.window)
    candidates = windows.join(broadcast(lsh_index), "band_key").filter(
        size(array_except("fragment", window)) == 0
    )

    start = (
        col("place") + array_position(window, col("fragment")[0]) - 1 - col("offset")
    ).cast("int")
    padding = shiftright("length", 2) + settings.window
    passage = F.slice(
        "shingles", greatest(start - padding, lit(0)) + 1, col("length") + 2 * padding
    )
    containment = size(array_intersect("wanted", passage)) / size("wanted")
    verified = candidates.join(broadcast(template_shingles), "template").filter(
        containment >= settings.min_containment
    )
    return verified.select(
        "doc_id",
        "license",
        containment.alias("containment"),
        "length",
        start.alias("start"),
    )


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    settings: Settings = Settings(),
) -> DataFrame:
    """Return each ``doc_id`` with its ``matches``: the best match per license, sorted by license name.

    Each match contains the ``license``, the ``containment`` (the fraction of the template's shingles found in the
    passage), and the passage's zero-based ``first_word`` and ``n_words``.
    """
    hits = reduce(
        DataFrame.union,
        (
            _match_templates(docs, batch, settings)
            for batch in _batch_templates(templates)
        ),
    )
    # A phrase repeated within a template yields several candidate start positions. The correct one has the most hits.
    rank_key = struct(
        "containment", "length", "count", (-col("start")).alias("earliness")
    )
    best_matches = (
        hits.groupBy(*hits.columns)
        .count()
        .groupBy("doc_id", "license")
        .agg(F.max(rank_key).alias("match"))
    )
    match_struct = struct(
        "license",
        "match.containment",
        greatest(-col("match.earliness"), lit(0)).alias("first_word"),
        (col("match.length") + settings.shingle_words - 1).alias("n_words"),
    )
    all_docs = best_matches.select("doc_id", match_struct.alias("match")).unionByName(
        docs.select("doc_id"), True
    )

    def supersedes(other: Column, match: Column) -> Column:
        ends = (m["first_word"] + m["n_words"] for m in (other, match))
        overlap = least(*ends) - greatest(other["first_word"], match["first_word"])
        other_score, match_score = (
            array(m["containment"], m["n_words"]) for m in (other, match)
        )
        return (2 * overlap > match["n_words"]) & (other_score > match_score)

    matches = array_sort(collect_list("match"))
    filtered_matches = F.filter(
        matches, lambda match: ~exists(matches, lambda other: supersedes(other, match))
    )
    return all_docs.groupBy("doc_id").agg(filtered_matches.alias("matches"))
