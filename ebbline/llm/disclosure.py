"""Score how much each term discloses about protected entities, based on corpus-wide co-occurrence.

Following Sánchez and Batet (2016), the fraction of an entity's information content that a term discloses is

    PMI(entity; term) / IC(entity) = 1 - ln p(entity | term) / ln p(entity).

To avoid a cross join of each document's entities and terms, entities that occur in exactly the same documents are
merged into one entity group (`kin`), and each group is joined only to terms whose document frequency allows them to
reach the thresholds. Documents with many entities are salted across tasks. No qualifying pair is lost.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.operators.joins import join_lookup
from ebbline.session import get_shuffle_partitions
from ebbline.storage.scratch import materialize

# A document's entity-term pairs are split into one salt bucket per this many entities.
ENTITIES_PER_PART = 32
# Tolerance so that rounding errors do not exclude a pair that is exactly on a threshold.
_EPSILON = 1e-9


@dataclass(frozen=True)
class DisclosureThresholds:
    """Minimum evidence for a term to count as disclosing. Exact and near duplicates are not independent documents."""

    # Minimum number of independent documents containing both the term and the entity, at any distance. One is enough
    # if the term never occurs without the entity and appears near it at least once.
    min_support: int = 3
    # Minimum fraction of the entity's documents containing the term. Rare words co-occur with common entities by chance.
    min_coverage: float = 0.25
    # Minimum information gain about the entity, in bits, over any stratum of the document, such as its language.
    min_bits: float = 1.0

    def __post_init__(self):
        if self.min_support < 2:
            raise ValueError(
                "one text alone would make every rare word of it a disclosure"
            )


def find_disclosing_terms(
    docs: DataFrame,
    doc_freqs: DataFrame,
    strata: DataFrame,
    min_disclosure: float,
    thresholds: DisclosureThresholds,
) -> DataFrame:
    """Return each `term` that scores at least `min_disclosure` for some entity, with its maximum `disclosure`.

    - `docs`: documents that mention an entity, with a unique `row`, a duplicate group (`family`), strata (`circles`),
      distinct `terms`, and `mentions`, which lists each `entity` with the terms `near` it.
    - `doc_freqs`: the document frequency (`holding`) of each `term` that occurs in more than one document.
    - `strata`: each stratum (`circle`), its document `count` and its index in `circles` (`place`). One spans the corpus.
    """
    num_salts = F.least(
        F.ceil(F.size("mentions") / ENTITIES_PER_PART),
        F.lit(get_shuffle_partitions(docs.sparkSession)),
    )
    docs = docs.withColumn("parts", num_salts)
    mentions = docs.select("row", "family", "circles", "parts", F.inline("mentions"))
    entity_to_group = materialize(
        mentions.groupBy("entity").agg(F.bit_xor(F.xxhash64("row")).alias("kin"))
    )
    mentions = materialize(mentions.join(entity_to_group, "entity").drop("entity"))
    doc_groups = materialize(mentions.drop("near").distinct())
    candidate_groups = materialize(
        _find_candidate_entity_groups(doc_groups, strata, min_disclosure, thresholds)
    )

    nearby_terms = (
        mentions.select("kin", F.explode("near").alias("term"))
        .distinct()
        .join(candidate_groups, "kin")
    )
    nearby_terms = nearby_terms.join(doc_freqs, "term", "left").fillna(1, ["holding"])
    in_range = F.col("holding").between(
        thresholds.min_coverage * F.col("naming"), F.col("naming")
    )
    nearby_terms = materialize(
        nearby_terms.where(in_range).select("kin", "term", "holding")
    )
    # A document's remaining terms matter only if one of its entity groups also occurs in other documents.
    recurring_groups = doc_groups.join(
        candidate_groups.where("naming > 1"), "kin", "left_semi"
    )
    doc_terms = docs.join(recurring_groups, "row", "left_semi").select(
        "row", "parts", F.explode("terms").alias("term")
    )
    doc_terms = materialize(
        doc_terms.join(
            doc_freqs.where(
                F.col("holding") <= candidate_groups.select(F.max("most")).scalar()
            ),
            "term",
        )
    )

    scores = _find_supported_disclosures(
        doc_groups, doc_terms, candidate_groups, thresholds
    ).union(
        _find_always_cooccurring_terms(nearby_terms, doc_groups, doc_terms).select(
            "term", F.lit(1.0)
        )
    )
    return (
        scores.groupBy("term")
        .agg(F.max("share").alias("disclosure"))
        .where(F.col("disclosure") >= min_disclosure)
    )


def _find_candidate_entity_groups(
    doc_groups: DataFrame,
    strata: DataFrame,
    min_disclosure: float,
    thresholds: DisclosureThresholds,
) -> DataFrame:
    """Return the entity groups that some term could disclose.

    Includes each group's document count (`naming`), independent document count (`mentioning`), `prior` probability,
    required p(entity | term) (`needed`), and the document frequency bounds for such a term (`fewest` and `most`).
    """
    group_strata = doc_groups.select(
        "kin", F.posexplode("circles").alias("place", "circle")
    )
    group_counts = group_strata.groupBy(*group_strata.columns).agg(
        F.count("*").alias("own")
    )
    stratum_counts = join_lookup(group_counts, strata, ["place", "circle"])
    rates = stratum_counts.groupBy("kin", "place").agg(
        F.expr("sum(own / (count + 1) * own) / sum(own) as rate")
    )
    baseline_rates = rates.groupBy("kin").agg(F.max("rate").alias("usual"))
    min_posterior = F.greatest(
        F.pow("prior", 1 - min_disclosure), F.col("usual") * 2**thresholds.min_bits
    )
    doc_counts = doc_groups.groupBy("kin").agg(
        F.count_distinct("family").alias("mentioning"), F.count("*").alias("naming")
    )
    return (
        doc_counts.join(baseline_rates, "kin")
        .withColumn(
            "prior", F.col("mentioning") / strata.select(F.max("count") + 1).scalar()
        )
        .withColumn("needed", min_posterior * (1 - _EPSILON))
        .where("needed <= 1")
        .withColumn(
            "fewest",
            F.greatest(
                F.col("mentioning") * thresholds.min_coverage,
                F.lit(thresholds.min_support),
            ),
        )
        .withColumn("most", F.expr("naming + mentioning * (1 / needed - 1)"))
    )


def _find_supported_disclosures(
    doc_groups: DataFrame,
    doc_terms: DataFrame,
    candidate_groups: DataFrame,
    thresholds: DisclosureThresholds,
) -> DataFrame:
    """Return the `term` and disclosure score (`share`) of each term-group pair with enough co-occurrence support."""
    join_keys = ["row", "band", "part"]
    num_partitions = get_shuffle_partitions(doc_groups.sparkSession)
    recurring_groups = doc_groups.join(
        candidate_groups.where("mentioning >= fewest").select("kin", "fewest", "most"),
        "kin",
    )
    banded_groups = recurring_groups.withColumn(
        "band", F.explode(F.sequence(_log2_bucket("fewest"), _log2_bucket("most")))
    )
    banded_groups = banded_groups.withColumn(
        "part", F.expr("explode(sequence(0, parts - 1))")
    ).repartition(num_partitions, *join_keys)
    banded_terms = doc_terms.where(F.col("holding") >= thresholds.min_support)
    banded_terms = banded_terms.withColumns(
        {"band": _log2_bucket("holding"), "part": F.pmod("term", "parts")}
    ).repartition(num_partitions, *join_keys)
    pairs = (
        banded_groups.join(banded_terms, join_keys)
        .where("holding between fewest and most")
        .groupBy("kin", "term", "holding")
    )
    pair_counts = pairs.agg(
        F.count_distinct("family").alias("support"), F.count("*").alias("beside")
    )
    # Duplicates count once as evidence for the entity, but every document counts as evidence against it.
    posterior = F.expr("support / (support + holding - beside)")
    supported_pairs = (
        pair_counts.where(F.col("support") >= thresholds.min_support)
        .join(candidate_groups, "kin")
        .where("support >= fewest")
    )
    score = 1 - F.log(posterior) / F.log("prior")
    return supported_pairs.where(posterior >= F.col("needed")).select(
        "term", score.alias("share")
    )


def _find_always_cooccurring_terms(
    nearby_terms: DataFrame, doc_groups: DataFrame, doc_terms: DataFrame
) -> DataFrame:
    """Return each `term` that appears near an entity group and occurs only in documents that mention that group."""
    cooccurrences = nearby_terms.join(doc_terms.select("row", "term"), "term").join(
        doc_groups, ["row", "kin"], "left_semi"
    )
    always_cooccurring = (
        cooccurrences.groupBy("kin", "term", "holding").count().where("count = holding")
    )
    return always_cooccurring.select("term").union(
        nearby_terms.where("holding = 1").select("term")
    )


def _log2_bucket(count_col: str) -> Column:
    return F.floor(F.log2(count_col))
