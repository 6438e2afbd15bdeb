"""Finding benchmark passages in a corpus by a prefix-filtered set join, in built-in functions only.

A window of benchmark words is the set of its shingles with their positions, and a stretch of a
document of the same size must contain all of that set. With the shingles ordered by their rarity in
the corpus, the necessary prefix of such a join (Xiao, Wang, Lin and Yu, 2008) is the rarest one
alone. So a phrase that a third of the corpus shares yields no candidates for a window that has any
rarer part. Candidates must then fit into the document, and are compared word for word.

The corpus is read once. Only the shingles that pass a Bloom filter of the benchmark's leave the
scan, each with the few words around it that the comparison needs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.documents import (
    DOCUMENT_KEY,
    select_key_and_text,
    text_or_empty,
    exclude_documents,
)
from cardwatch.llm.screens import build_membership_filter
from cardwatch.operators.joins import skew_join
from cardwatch.sources.scratch import materialize

ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# All ASCII characters but digits and small letters.
SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class OverlapRule:
    """A document is contaminated when windows of `window_words` cover at least `percent` of its words.

    `shingle_words` changes only the cost: longer shingles let fewer positions through the scan.
    """

    window_words: int = 13
    percent: int = 5
    shingle_words: int = 8


DEFAULT_RULE = OverlapRule()


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Per row: `doc_id`, `n_words`, `hit_words`, `n_hit`, `item_ids` and `contaminated`.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case. Every run of
    `window_words` words of an item of `benchmark` (`item_id`, `text`) is a window, and a shorter item is
    one window. `hit_words` lists the positions, from 0, that lie inside any occurrence of a window, and
    `item_ids` the items with such a window; both are sorted and distinct.

    Null and empty texts have no words, so they neither hit nor are hit. An item with a null id hits words
    but is not listed, and a repeated item counts once. Repeated documents each get the same answer. Other
    columns are ignored, and with an empty benchmark nothing is contaminated.
    """
    return _build_contamination_report(documents, benchmark, rule).drop("text_hash")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """The rows that `find_contamination` does not call contaminated, with all their columns."""
    return exclude_documents(
        documents,
        _build_contamination_report(documents, benchmark, rule).filter("contaminated"),
    )


def _build_contamination_report(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    windows = materialize(_build_benchmark_windows(benchmark, rule))
    shingles = _explode_window_shingles(windows, rule)
    scanned = materialize(_scan(documents, shingles, rule))
    occurrences = scanned.filter(F.col("context").isNotNull())

    candidates = skew_join(
        occurrences, _select_rarest_shingles(shingles, occurrences), ["shingle"]
    )
    start = F.col("position") - F.col("offset")
    fits = (F.col("length") <= F.col("n_words")) & start.between(
        0, F.col("n_words") - F.col("length")
    )
    stretch = F.slice("context", start - F.col("context_start") + 1, F.col("length"))
    hits = (
        candidates.filter(
            F.when(fits & (start >= F.col("context_start")), stretch == F.col("words"))
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(
            _union_arrays(F.sequence(start, start + F.col("length") - 1)).alias(
                "hit_words"
            ),
            _union_arrays(F.col("item_ids")).alias("item_ids"),
        )
    )

    lengths = scanned.filter("is_first").select(
        *DOCUMENT_KEY, F.col("n_words").cast("long")
    )
    return (
        skew_join(lengths, hits, DOCUMENT_KEY, "left", nulls_match=True)
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("hit_words", "item_ids")}
        )
        .select(
            *DOCUMENT_KEY,
            "n_words",
            "hit_words",
            F.size("hit_words").cast("long").alias("n_hit"),
            "item_ids"
        )
        .withColumn(
            "contaminated",
            (F.col("n_hit") > 0)
            & (100 * F.col("n_hit") >= rule.percent * F.col("n_words")),
        )
    )


def _tokenize_text() -> Column:
    return F.array_remove(
        F.split(
            F.translate(text_or_empty(), ASCII_UPPERCASE, ASCII_UPPERCASE.lower()),
            SEPARATOR_PATTERN,
        ),
        "",
    ).alias("words")


def _hash_shingle(rule: OverlapRule) -> Column:
    """The hash of `width` of the `words` from `position` on. Null arguments leave a hash as it is."""
    parts = [
        F.when(F.col("width") > shift, F.get("words", F.col("position") + shift))
        for shift in range(rule.shingle_words)
    ]
    return F.xxhash64(*parts).alias("shingle")


def _explode_start_positions(width: Column | int) -> Column:
    """One row per `position` at which so many of the `words` begin, and always one for position 0."""
    return F.explode(
        F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0)))
    ).alias("position")


def _union_arrays(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))


def _build_benchmark_windows(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """The distinct windows as `words`, so that a template of many items is searched for once."""
    return (
        benchmark.select("item_id", _tokenize_text())
        .filter(F.size("words") > 0)
        .select("item_id", "words", _explode_start_positions(rule.window_words))
        .groupBy(
            F.slice("words", F.col("position") + 1, rule.window_words).alias("words")
        )
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )


def _explode_window_shingles(windows: DataFrame, rule: OverlapRule) -> DataFrame:
    sized = windows.withColumn(
        "width", F.least(F.size("words"), F.lit(rule.shingle_words))
    )
    placed = sized.select("*", _explode_start_positions(F.col("width")))
    return placed.select(
        "words",
        "item_ids",
        "width",
        F.col("position").alias("offset"),
        _hash_shingle(rule),
    )


def _scan(documents: DataFrame, shingles: DataFrame, rule: OverlapRule) -> DataFrame:
    """One row that `is_first` for each document, and one with a `context` per shingle that the benchmark may have."""
    widths = sorted(
        {rule.shingle_words, *shingles.agg(F.collect_set("width")).first()[0]}
    )
    positions = (
        select_key_and_text(documents)
        .select(*DOCUMENT_KEY, _tokenize_text())
        .select("*", F.explode(F.lit(widths)).alias("width"))
        .select("*", _explode_start_positions(F.col("width")))
        .select(
            "*",
            _hash_shingle(rule),
            ((F.col("position") == 0) & (F.col("width") == widths[0])).alias(
                "is_first"
            ),
        )
    )
    # A narrower shingle is a whole item, so no window reaches beyond it.
    reach = F.when(
        F.col("width") == rule.shingle_words,
        max(rule.window_words - rule.shingle_words, 0),
    ).otherwise(0)
    first = F.greatest(F.col("position") - reach, F.lit(0))
    context = F.when(
        F.col("maybe"), F.slice("words", first + 1, F.col("width") + 2 * reach)
    )
    return (
        build_membership_filter(shingles, "shingle")
        .flag(positions)
        .filter(F.col("maybe") | F.col("is_first"))
        .withColumns(
            {"n_words": F.size("words"), "context_start": first, "context": context}
        )
        .select(
            *DOCUMENT_KEY,
            "n_words",
            "is_first",
            "position",
            "shingle",
            "context_start",
            "context"
        )
    )


def _select_rarest_shingles(shingles: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Each window with its rarest `shingle` and that one's `offset`, unless the corpus lacks it altogether."""
    frequencies = occurrences.groupBy("shingle").agg(F.count("*").alias("frequency"))
    rarity = F.struct(
        F.coalesce("frequency", F.lit(0)).alias("frequency"), "offset", "shingle"
    )
    return (
        skew_join(shingles, frequencies, ["shingle"], "left")
        .groupBy("words", "item_ids")
        .agg(F.min(rarity).alias("rarest"))
        .filter(F.col("rarest.frequency") > 0)
        .select(
            "rarest.shingle",
            "rarest.offset",
            "words",
            F.size("words").alias("length"),
            "item_ids",
        )
    )
