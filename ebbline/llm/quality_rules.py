"""Quality filtering: two fixed thresholds, then robust multivariate outlier detection per language and source.

Uses only DataFrame and SQL functions. Texts are read once, and only their counts are passed downstream.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbline.llm.robust_covariance import RobustCovariance, chi_square_quantile
from ebbline.llm.selection import null_safe_hash, row_hash, anti_join_documents
from ebbline.llm.text_statistics import REPEAT_WINDOW, text_statistics
from ebbline.llm.words import clean_text
from ebbline.operators.joins import join_lookup
from ebbline.storage.scratch import keeps_only_result, materialize

# Maps each feature to its transformed statistic and number of independent trials. The arcsine square root of a
# proportion over n trials has variance 1 / 4n regardless of the proportion, and the log mean length of n words has
# about the same. This is the only regularisation. Document length is excluded because it does not indicate quality.
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", "n_words"),
    "symbols": ("asin(sqrt(n_symbols / word_chars))", "n_words"),
    "capitals": ("asin(sqrt(n_upper / word_chars))", "n_words"),
    "nonletters": ("asin(sqrt(n_nonletters / word_chars))", "n_words"),
    "repeated_lines": ("asin(sqrt(n_dup_lines / n_lines))", "n_lines"),
    "repeated_words": (
        "asin(sqrt(n_repeat_words / n_words))",
        f"n_words / {REPEAT_WINDOW}",
    ),
    "echoes": ("asin(sqrt(n_echo_words / n_words))", "n_words"),
}


@dataclass(frozen=True)
class QualityRules:
    min_words: int = 20
    max_repeat_percent: int = 30
    # Columns that define the peer group a document is compared with. Matching is null-safe.
    peers: tuple[str, ...] = ("lang", "source")
    # Fraction of normally distributed documents that would fall within the outlier cut-off.
    coverage: float = 0.9999


@keeps_only_result
def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return `doc_id`, `text_statistics`, `base_failed`, `kept`, `squared_distance` and `row_hash` for each row.

    Texts with too few words (including null and empty texts) or too many repeated words are marked `base_failed`.
    They are rejected, have no distance and are excluded from the fit. Other texts are kept unless their Mahalanobis
    distance from their peer group's robust estimate exceeds the cut-off. Duplicate rows all count towards the fit
    and get the same result.

    Each source's estimate is shrunk towards its language's, and each language's towards the corpus's, with stronger
    shrinkage for smaller groups. A source's only text is therefore scored mostly against its language, while a few
    similar texts establish their own baseline.
    """
    group_keys = {
        f"circle_{level}": null_safe_hash(*rules.peers[:level])
        for level in range(len(rules.peers) + 1)
    }
    statistics = text_statistics(clean_text()).alias("statistics")
    group_cols = [key.alias(name) for name, key in group_keys.items()]
    doc_stats = materialize(
        docs.select("doc_id", statistics, row_hash(rules.peers), *group_cols)
    )
    failed_sql = f"n_words < {rules.min_words} or 100 * n_repeat_words > {rules.max_repeat_percent} * n_words"
    feature_exprs = [
        f"if(base_failed, null, {expr}) as {name}"
        for name, (expr, _) in FEATURES.items()
    ]
    features = doc_stats.selectExpr("*", "statistics.*").selectExpr(
        "*", f"{failed_sql} as base_failed"
    )
    features = features.selectExpr("*", *feature_exprs)

    eligible = features.where("not base_failed")
    variances = [f"try_divide(0.25D, {trials})" for _, trials in FEATURES.values()]
    # Round so that the result does not depend on row order.
    noise = eligible.selectExpr(
        *[f"coalesce(round(sqrt(avg({variance})), 6), 1)" for variance in variances]
    ).first()
    covariance = RobustCovariance(dict(zip(FEATURES, noise, strict=True)))
    with_estimates = join_lookup(
        features, covariance.fit(eligible, *group_keys), list(group_keys)[-1:], "left"
    )
    scored = covariance.with_squared_distance(with_estimates, variances)
    return scored.select(
        "doc_id",
        "statistics.*",
        "base_failed",
        _passes_quality_rules(rules),
        "squared_distance",
        "row_hash",
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Drop the rows that `judge_quality` rejects, preserving all columns."""
    return anti_join_documents(
        docs, judge_quality(docs, rules).where("not kept"), rules.peers
    )


def _passes_quality_rules(rules: QualityRules) -> Column:
    is_outlier = F.col("squared_distance") > chi_square_quantile(
        rules.coverage, len(FEATURES)
    )
    return (~F.col("base_failed") & ~F.coalesce(is_outlier, F.lit(False))).alias("kept")
