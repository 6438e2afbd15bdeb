"""Entity resolution for people registered as multiple clients, who could evade the passport blacklist.

Clients are never compared pairwise. Each record gets signatures that it shares with another record
if and only if they match, and clients are grouped by signature. The cost of a very common name or a
placeholder phone number is therefore linear in its row count rather than quadratic.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.analytics.networks import groups_sharing
from cardwatch.functions.measures import has_multiple_values
from cardwatch.functions.text import full_name, null_if_empty, trim_to_null
from cardwatch.operators.joins import lookup_join, skew_join
from cardwatch.operators.sieve import prefilter_by_keys
from cardwatch.operators.tasks import repartition_by_row_count
from cardwatch.sources.scratch import materialize

NAME_PARTS = ["last_name", "first_name", "patronymic"]
# Minimum match confidence for merging two clients into one person.
STRONG_MATCH_CONFIDENCE = 0.8
# A phone is treated as an office or placeholder number if it has more distinct names than this,
# repeats one digit seven times in a row, or has fewer than seven digits.
MAX_PHONE_HOLDERS = 10
FILLER_PHONE = r"(\d)\1{6}|^.{0,6}$"
# A full name is rare if its expected count, given the frequencies of its parts, is below this threshold.
RARE_NAME_THRESHOLD = 0.001


@dataclass(frozen=True)
class MatchRule:
    """A rule that requires an exact match on the `equal` fields and allows at most one typo in the `alike` field.

    `confidence` ranks the rules for analysts; it is a heuristic, not a measured probability.
    """

    name: str
    confidence: float
    equal: tuple[str, ...]
    alike: str | None = None


MATCH_RULES = (
    MatchRule("passport_and_name", 0.99, ("passport",), alike="short_name"),
    MatchRule("passport_and_swapped_names", 0.95, ("passport", "sorted_name")),
    MatchRule(
        "passport_and_given_names", 0.95, ("passport", "first_name", "patronymic")
    ),
    MatchRule(
        "passport_and_family_names", 0.90, ("passport", "last_name", "patronymic")
    ),
    MatchRule("phone_and_full_name", 0.90, ("phone", "sorted_name", "patronymic")),
    MatchRule(
        "phone_and_misspelt_name",
        0.85,
        ("phone", "first_name", "patronymic"),
        alike="last_name",
    ),
    MatchRule("rare_full_name", 0.80, ("rare_name",)),
    MatchRule("full_name", 0.70, ("sorted_name", "patronymic")),
    MatchRule(
        "misspelt_last_name", 0.60, ("first_name", "patronymic"), alike="last_name"
    ),
    MatchRule(
        "misspelt_first_name", 0.60, ("last_name", "patronymic"), alike="first_name"
    ),
    MatchRule("misspelt_patronymic", 0.60, ("short_name",), alike="patronymic"),
    MatchRule("name_without_patronymic", 0.50, ("unambiguous_name",)),
)


def find_duplicate_clients(
    clients: DataFrame, blacklist: DataFrame, min_confidence: float = 0.0
) -> DataFrame:
    """Return one row per client who is, or may be, a duplicate of another.

    Only strong matches merge clients into one person: a name plus a passport or personal phone, or a
    rare full name. `person_id` is the person's minimum client id and `registrations` is their client
    count. A client with only a weak name match remains a separate person and is listed for analyst review.
    `match_rule`, `confidence` and `matched_client` describe the client's best match. `evades_blacklist`
    flags a client whose own passports are not blacklisted when another of the person's passports is.
    """
    rules = [rule for rule in MATCH_RULES if rule.confidence >= min_confidence]
    matches = materialize(_find_matches(_normalize_clients(clients), rules))
    matched_id = F.when(F.col("client_id") == F.col("first"), F.col("last")).otherwise(
        F.col("first")
    )
    best_match_agg = F.max(
        F.struct("confidence", "match_rule", matched_id.alias("matched_client"))
    )
    best_matches = matches.groupBy("client_id").agg(best_match_agg.alias("best"))

    blacklisted_passports = blacklist.select(
        "passport_num", F.lit(True).alias("listed")
    ).distinct()
    details = clients.select(
        "client_id",
        full_name(*NAME_PARTS).alias("fio"),
        trim_to_null("passport_num").alias("passport_num"),
    )
    matched_clients = (
        skew_join(
            skew_join(details, best_matches, ["client_id"]),
            blacklisted_passports,
            ["passport_num"],
            "left",
        )
        .groupBy("client_id", "best")
        .agg(
            F.max(
                F.struct(
                    F.col("listed").isNotNull().alias("blacklisted"),
                    "passport_num",
                    "fio",
                )
            ).alias("record")
        )
    )
    clusters = groups_sharing(
        matches.filter(
            F.col("confidence") >= STRONG_MATCH_CONFIDENCE
        ).withColumnRenamed("first", "identifier")
    )
    members = materialize(
        skew_join(matched_clients, clusters, ["client_id"], "left").select(
            "client_id",
            F.coalesce("group_id", "client_id").alias("person_id"),
            F.coalesce("group_size", F.lit(1)).alias("registrations"),
            "record.fio",
            "record.passport_num",
            "best.match_rule",
            "best.confidence",
            "best.matched_client",
            "record.blacklisted",
        )
    )
    person_flags = members.groupBy("person_id").agg(
        F.bool_or("blacklisted").alias("any_listed")
    )
    evades_blacklist = F.col("any_listed") & ~F.col("blacklisted")
    return skew_join(members, person_flags, ["person_id"]).select(
        *members.columns, evades_blacklist.alias("evades_blacklist")
    )


def _normalize_clients(clients: DataFrame) -> DataFrame:
    """Normalize data entry variations in client records: case, punctuation, spacing and the letter ё."""
    name_exprs = {
        name: F.regexp_replace(F.translate(F.lower(name), "ё", "е"), r"\P{L}", "")
        for name in NAME_PARTS
    }
    identifier_exprs = {
        "passport": F.regexp_replace(F.upper("passport_num"), r"[^\p{L}0-9]", ""),
        "phone": F.regexp_replace("phone", "[^0-9]", ""),
    }
    last_name = F.col("last_name")
    first_name = F.col("first_name")
    records = materialize(
        clients.select(
            "client_id",
            *[
                null_if_empty(expr).alias(name)
                for name, expr in (name_exprs | identifier_exprs).items()
            ],
        )
        .distinct()
        .withColumn("short_name", F.concat(last_name, F.lit(" "), first_name))
        .withColumn(
            "sorted_name",
            F.least("short_name", F.concat(first_name, F.lit(" "), last_name)),
        )
    )
    # Match a record without a patronymic by name only if that name has at most one distinct patronymic.
    ambiguity = records.groupBy("short_name").agg(
        has_multiple_values("patronymic").alias("ambiguous")
    )
    flagged = materialize(
        lookup_join(
            _apply_rarity_checks(records),
            ambiguity.filter("ambiguous"),
            ["short_name"],
            "left",
        )
    )
    return flagged.withColumn(
        "unambiguous_name", F.when(F.col("ambiguous").isNull(), F.col("short_name"))
    )


def _apply_rarity_checks(records: DataFrame) -> DataFrame:
    """Null out office and placeholder phones, and add `rare_name` where the full name identifies a person."""
    with_counts = records
    total = max(records.count(), 1)
    for name in NAME_PARTS:
        with_counts = lookup_join(
            with_counts,
            records.groupBy(name).agg(F.count("*").alias(f"same_{name}")),
            [name],
            "left",
        )
    holder_count = F.count_distinct(
        F.struct(F.coalesce("sorted_name", "last_name", "first_name"), "patronymic")
    )
    phones = records.groupBy("phone").agg(
        (holder_count > MAX_PHONE_HOLDERS).alias("crowded")
    )
    with_counts = lookup_join(with_counts, phones.filter("crowded"), ["phone"], "left")
    last_name_freq, first_name_freq, patronymic_freq = (
        F.col(f"same_{name}") / total for name in NAME_PARTS
    )
    is_rare = (
        total * last_name_freq * first_name_freq * patronymic_freq < RARE_NAME_THRESHOLD
    )
    is_personal_phone = F.col("crowded").isNull() & ~F.col("phone").rlike(FILLER_PHONE)
    return with_counts.withColumn(
        "phone", F.when(is_personal_phone, F.col("phone"))
    ).select(
        *records.columns,
        F.when(is_rare, F.concat("short_name", F.lit(" "), "patronymic")).alias(
            "rare_name"
        ),
    )


def _find_matches(records: DataFrame, rules: list[MatchRule]) -> DataFrame:
    """Return the min (`first`) and max (`last`) client id of each shared signature, per client and rule.

    Singleton blocks are filtered out first, using only the hashes of the blocking keys.
    """
    blocks = [
        F.struct(
            F.lit(rule.name).alias("match_rule"),
            F.lit(rule.confidence).alias("confidence"),
            F.concat(
                F.lit(rule.name), *[F.concat(F.lit("|"), name) for name in rule.equal]
            ).alias("block"),
            (F.col(rule.alike) if rule.alike else F.lit("")).alias("spelling"),
        )
        for rule in rules
    ]
    entries = (
        records.select("client_id", F.inline(F.array(*blocks)))
        .dropna()
        .withColumn("hash", F.xxhash64("block"))
    )
    shared_hashes = (
        entries.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    candidates = materialize(prefilter_by_keys(entries, shared_hashes).drop("hash"))
    client_bounds = (
        _find_signature_client_bounds(candidates)
        .filter(F.col("first") != F.col("last"))
        .distinct()
    )
    return skew_join(candidates, client_bounds, ["block", "spelling"]).drop(
        "block", "spelling"
    )


def _find_signature_client_bounds(candidates: DataFrame) -> DataFrame:
    """Return the min (`first`) and max (`last`) client id of each typo variant, per block and spelling.

    A word's dozens of variants are never shuffled. Each has one of the word's four anchors (prefixes and
    suffixes), so distinct spellings are partitioned by anchor and expanded into variants only where
    several share one. The result may contain duplicate rows.
    """
    spellings = candidates.groupBy("block", "spelling").agg(
        F.min("client_id").alias("first"), F.max("client_id").alias("last")
    )
    anchors = [
        anchor
        for extra_length in (0, 1)
        for anchor in _prefix_and_suffix(
            "spelling", F.length("spelling") + extra_length
        )
    ]
    with_anchors = spellings.withColumn("anchor", F.explode(F.array(*anchors))).dropna()
    # The hashes only speed up the sorts.
    anchor_window, variant_window = [
        Window.partitionBy(F.xxhash64(*keys), *keys)
        for keys in (["block", "anchor"], ["block", "anchor", "variant"])
    ]
    partitioned = (
        repartition_by_row_count(
            with_anchors, ["block", "anchor"], len(anchors) * candidates.count()
        )
        .withColumn("alone", F.count("*").over(anchor_window) == 1)
        .withColumn("word", F.when(F.col("alone"), "").otherwise(F.col("spelling")))
    )
    prefix, suffix = _prefix_and_suffix("variant", F.length("variant"))
    variant_anchor = F.when(prefix.rlike("[?~]"), suffix).otherwise(prefix)
    return (
        explode_typo_variants(partitioned, "word")
        .filter(F.col("alone") | (F.col("anchor") == variant_anchor))
        .withColumns(
            {
                "first": F.min("first").over(variant_window),
                "last": F.max("last").over(variant_window),
            }
        )
        .select(*spellings.columns)
    )


def _prefix_and_suffix(text_col: str, length: Column) -> tuple[Column, Column]:
    """Return the prefix and suffix anchors for variants of the given `length`. A single typo can't affect both."""
    affix_length = F.greatest(F.floor(length / 2) - 1, F.lit(0)).cast("int")
    return (
        F.when(
            length > 0,
            F.concat(length.cast("string"), F.lit("<"), F.left(text_col, affix_length)),
        ),
        F.when(
            affix_length > 0,
            F.concat(
                length.cast("string"), F.lit(">"), F.right(text_col, affix_length)
            ),
        ),
    )


def explode_typo_variants(df: DataFrame, word_col: str) -> DataFrame:
    """Return one row per `variant` of each word. Two words share one if and only if they are at most one typo apart.

    A typo is a substitution, an insertion or deletion, or a transposition of adjacent characters.
    """
    position = F.col("place")
    char = F.substr(word_col, position + 1, F.lit(1))
    next_char = F.substr(word_col, position + 2, F.lit(1))
    wildcard = F.lit("?")
    transposition = F.concat(
        F.lit("~"), F.least(char, next_char), F.greatest(char, next_char)
    )

    def replace_chars(n_chars: int, replacement: Column) -> Column:
        pattern = F.concat(
            F.left(word_col, position),
            replacement,
            F.substr(word_col, position + 1 + n_chars),
        )
        return F.when(position + n_chars <= F.length(word_col), pattern)

    variants = F.array(
        replace_chars(0, wildcard),
        replace_chars(1, wildcard),
        replace_chars(2, transposition),
    )
    return (
        df.withColumn("place", F.explode(F.sequence(F.lit(0), F.length(word_col))))
        .select(*df.columns, F.explode(variants).alias("variant"))
        .filter(F.col("variant").isNotNull())
    )
