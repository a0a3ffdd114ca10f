"""URL filtering with pattern rules that are indexed by their rarest literal token.

Patterns are matched against a URL's concatenated host, path and query. The syntax follows content blocker filter
lists: a leading `||` matches the start of the host or one of its labels, `*` matches any characters, and `^`
matches either end of the string or one character other than an ASCII letter or digit. Everything else is literal.
Hosts are lowercased.

A token is a sequence of ASCII letters and digits. If a token is delimited on both sides in a pattern, every
matching URL must contain it, so each URL only needs to be checked against the rules indexed by its own tokens.
"""

import string
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.operators.joins import join_lookup
from ebbline.session import create_local_df
from ebbline.storage.scratch import materialize

# Hostname keywords that indicate gambling, adult, drug-selling, advertising and spam sites.
UNWANTED_HOST_WORDS = (
    *("casino", "casinos", "bets", "betting", "poker", "slots"),
    *("adult", "porn", "xxx", "escort"),
    *("pills", "viagra", "cialis"),
    *("ads", "adserver", "adtrack"),
    *("spam", "warez", "phishing"),
)

_TOKEN = "[A-Za-z0-9]+"
_BOUNDED_TOKEN = f"(?<=[^A-Za-z0-9*]){_TOKEN}(?=[^A-Za-z0-9*])"


class Rule(NamedTuple):
    """A URL filter rule. Conflicts resolve by highest priority, then 'block' over 'allow', then name descending."""

    rule: str
    verdict: str
    pattern: str
    priority: int = 0
    host_only: bool = False


def site_rule(verdict: str, host: str, path: str = "/") -> Rule:
    """Build a rule matching the prefix `path` on a host and its subdomains. The longest match takes precedence."""
    if not path.startswith("/") or set(host + path) & set("*^?#"):
        raise ValueError(f"{host}{path} is not a literal host and path")
    return Rule(
        host + path, verdict, f"||{host.lower()}{path}", priority=len(host + path)
    )


def host_word_rule(word: str) -> Rule:
    """Build a rule that blocks hosts containing `word` as a whole token, unless a site rule matches."""
    return Rule(word, "block", f"^{word}^", host_only=True)


def build_rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Create a DataFrame of rules. Large rule sets can instead be read from storage with the same schema."""
    return create_local_df(
        spark,
        rules,
        "rule string, verdict string, pattern string, priority int, host_only boolean",
    )


def classify_urls(
    pages_df: DataFrame, rules_df: DataFrame, default: str = "allow"
) -> DataFrame:
    """Classify each (`page_id`, `url`) row by its highest-precedence matching rule.

    Returns `page_id`, `host`, `path`, `rule`, `verdict` and `priority`.
    The host runs from the first `://` to the next `/`, `?` or `#`, and the path from there to `?` or `#`. Both are
    empty for a null URL or one without `://`. If no rule matches, the verdict is `default` and the rule is null.
    Duplicate rows and rules do not affect verdicts. Rules without a bounded token cannot be indexed and are rejected.
    """
    parsed_df = pages_df.select("page_id", *_parse_url_columns())
    classified_df = parsed_df.join(
        _resolve_matching_rules(parsed_df, rules_df), "address", "left"
    )
    verdict = F.coalesce("verdict", F.lit(default)).alias("verdict")
    return classified_df.select("page_id", "host", "path", "rule", verdict, "priority")


def index_rules(rules_df: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its `regex` and index `token`: its least frequent bounded token in `url_tokens`."""
    parsed = rules_df.select(
        *Rule._fields,
        F.regexp_extract_all("pattern", F.lit(_BOUNDED_TOKEN), 0).alias("tokens"),
    )
    is_valid = F.expr("size(tokens) > 0 and verdict in ('allow', 'block')")
    if invalid_row := parsed.where(~F.coalesce(is_valid, F.lit(False))).first():
        raise ValueError(
            f"rule {invalid_row.rule!r} needs a bounded literal token and a verdict of allow or block"
        )
    rule_tokens = parsed.select(*Rule._fields, F.explode("tokens").alias("token"))
    vocab = materialize(rule_tokens.groupBy("token").agg(F.count("*").alias("rules")))
    freqs = (
        join_lookup(url_tokens.select("token"), vocab, ["token"])
        .groupBy("token")
        .agg(F.count("*").alias("urls"))
    )
    token_counts = materialize(vocab.join(freqs, "token", "left").fillna({"urls": 0}))
    rarest_token = F.min(F.struct("urls", "rules", "token"))["token"].alias("token")
    indexed_rules = (
        rule_tokens.join(token_counts, "token").groupBy(*Rule._fields).agg(rarest_token)
    )
    return materialize(
        indexed_rules.withColumn("regex", _pattern_to_regex(F.col("pattern")))
    )


def _resolve_matching_rules(parsed_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    tokens = F.array_distinct(F.regexp_extract_all("address", F.lit(_TOKEN), 0))
    url_tokens = parsed_df.select("address", "host", F.explode(tokens).alias("token"))
    candidates_df = join_lookup(
        url_tokens, index_rules(rules_df, url_tokens), ["token"]
    )
    matches_df = candidates_df.where("regexp_like(if(host_only, host, address), regex)")
    best_matches_df = matches_df.groupBy("address").agg(
        F.max(F.struct("priority", "verdict", "rule")).alias("winner")
    )
    return materialize(best_matches_df.select("address", "winner.*"))


def _parse_url_columns() -> list[Column]:
    """Parse `url` into `host`, `path` and `address`, the string that patterns are matched against."""
    url = F.coalesce(F.col("url"), F.lit(""))
    host, path, query = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)([^#]*)", group)
        for group in (1, 2, 3)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return [
        host.alias("host"),
        path.alias("path"),
        F.concat(host, path, query).alias("address"),
    ]


def _pattern_to_regex(pattern: Column) -> Column:
    anchor = F.when(pattern.startswith("||"), r"\A(?:[^/?]*\.)?").otherwise("")
    escaped = F.regexp_replace(
        F.regexp_replace(pattern, r"\A\|\|", ""), r"[\p{Punct}&&[^*^]]", r"\\$0"
    )
    with_separators = F.replace(escaped, F.lit("^"), F.lit(r"(?:\A|\z|[^A-Za-z0-9])"))
    return F.concat(
        F.lit("(?s)"), anchor, F.replace(with_separators, F.lit("*"), F.lit(".*"))
    )
