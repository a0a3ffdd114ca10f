"""Predefined corpus queries over whole Parquet tables, each with the signature `query(spark, data_dir)`."""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbline.llm import identifiers, mixing, url_filter
from ebbline.llm.importance import ImportanceModel, resample
from ebbline.llm.minhash import MinHash
from ebbline.llm.near_duplicates import find_near_duplicates
from ebbline.llm.packing import chunk_documents, pack_chunks
from ebbline.llm.prefix_trie import PrefixTrie, digest_terminal_ids
from ebbline.llm.quality_rules import judge_quality
from ebbline.llm.sanitisation import find_personal_data
from ebbline.llm.selection import join_labels
from ebbline.llm.similar_vectors import find_similar_vectors
from ebbline.llm.tiered_packing import balance_steps, pack_in_tiers, explode_chunks
from ebbline.llm.token_counts import TokenCountCache, count_tokens
from ebbline.llm.tokenizer import Tokenizer
from ebbline.llm.toxicity.classifier import train_toxicity_classifier
from ebbline.llm.vector_codes import Codebooks
from ebbline.operators.joins import join_lookup
from ebbline.sources.tables import table_path
from ebbline.storage.scratch import materialize
from ebbline.storage.workspace import Workspace

SOURCE_WEIGHTS = (1, 2, 3)
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOXICITY_THRESHOLD = 0.3
SITE_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Return a predicate matching the 25% of `doc_id` values whose labels are held out from training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def plan_mix(doc_stats: DataFrame) -> DataFrame:
    """Compute each source's target, rate and seed from `mixing.compute_document_stats`, cycling weights 1, 2, 3."""
    sizes = mixing.source_sizes(doc_stats, F.col("size"))
    rates = mixing.repetition_rates(
        sizes, mixing.cycling_weights(sizes, SOURCE_WEIGHTS)
    )
    return mixing.with_best_seeds(rates, doc_stats)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document when mixing sources with cycling weights 1, 2, 3."""
    doc_stats = mixing.compute_document_stats(read_corpus_table(spark, data_dir))
    rates = plan_mix(doc_stats)
    mixed = mixing.mix_sources(doc_stats, rates)
    totals = mixed.groupBy("row").agg(
        F.sum("size").alias("taken"), F.count("*").alias("copies")
    )
    report = (
        join_lookup(doc_stats, rates, ["source"])
        .join(totals, "row", "left")
        .fillna(0, ["taken", "copies"])
    )
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those over the token limit. Each run starts with an empty cache."""
    cache = TokenCountCache(
        spark,
        Workspace.fresh(spark, "token_counts").folder,
        Tokenizer.load(COUNTING_TOKENIZER),
    )
    counts = count_tokens(read_corpus_table(spark, data_dir), cache)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document statistics with the results of the fixed thresholds and per-language/source outlier check."""
    results = judge_quality(read_corpus_table(spark, data_dir))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return results.select(
        "doc_id", *count_cols, "base_failed", "kept", "squared_distance"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by its longest matching site `rule`. If none matches, block hosts with a blocklisted word."""
    site_rules = [url_filter.site_rule(*rule) for rule in SITE_RULES]
    rules = url_filter.build_rule_table(
        spark,
        [*site_rules, *map(url_filter.host_word_rule, url_filter.UNWANTED_HOST_WORDS)],
    )
    classified = url_filter.classify_urls(
        read_corpus_table(spark, data_dir, "pages"), rules
    )
    rule_sql = "if(priority > 0, rule, null) as rule"
    host_word_sql = "if(priority = 0, rule, null) as host_word"
    return classified.selectExpr(
        "page_id", "host", "path", rule_sql, "verdict", host_word_sql
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: direct identifier counts by kind, a digest of their spans, and all spans to redact."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    counts = [
        F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
        for kind in identifiers.KINDS
    ]
    digest = F.sha2(format_spans(filter_spans(*identifiers.KINDS)), 256).alias(
        "base_sha256"
    )
    detections = find_personal_data(read_corpus_table(spark, data_dir))
    extra_counts = F.size(filter_spans("secret")).cast("long").alias(
        "n_secret"
    ), F.size("spans").cast("long").alias("n_spans")
    return detections.select(
        "doc_id",
        *counts,
        digest,
        format_spans(F.col("spans")).alias("spans"),
        *extra_counts,
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 3-word shingles and a Jaccard similarity threshold of 0.85."""
    minhash = MinHash(shingle_words=3, threshold=0.85)
    return find_near_duplicates(read_corpus_table(spark, data_dir), minhash).drop(
        "row_hash"
    )


def packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's placement and token id checksum."""
    docs = read_corpus_table(spark, data_dir)
    chunks = chunk_documents(
        docs, Tokenizer.load(PACKING_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and group at a cosine similarity threshold of 0.95."""
    return find_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a weakly supervised classifier trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    scores = train_toxicity_classifier(docs, labels.where(~is_held_out())).score(docs)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight, targeting texts labelled high quality, and whether it is sampled.

    The sampling fraction is the fraction of labels that are high quality, or 1 if there are no labels.
    Held-out labels are not used.
    """
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").where(
        ~is_held_out() & F.col("quality").isin(0, 1)
    )
    positive_ids = materialize(labels.where("quality = 1").select("doc_id").distinct())
    target = join_labels(docs.select("doc_id", "text"), positive_ids)
    (fraction,) = labels.agg(F.coalesce(F.avg("quality"), F.lit(1.0))).first()
    resampled = resample(
        docs, ImportanceModel.fit(docs, target), round(fraction * docs.count())
    )
    return resampled.drop("row_hash").withColumn("held_out", is_held_out())


def tiered_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chunk's placement in a 128, 512 or 2,048-token window, token id checksum, step and device."""
    sequences = pack_in_tiers(
        read_corpus_table(spark, data_dir),
        Tokenizer.load(PACKING_TOKENIZER),
        END_OF_DOCUMENT,
    )
    columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "window",
    ]
    chunks = (
        explode_chunks(sequences)
        .withColumn("ids_crc32", F.crc32("ids"))
        .select(*columns)
    )
    return chunks.join(balance_steps(sequences), "sequence_id").select(
        *columns, "step", "device"
    )


def trie_report(trie: PrefixTrie) -> DataFrame:
    """Return the trie's nodes, each with a digest of the ids of the conversations that end there."""
    with_digests = trie.nodes.join(
        digest_terminal_ids(trie.endings), "node", "left"
    ).drop("node")
    return with_digests.fillna(hashlib.sha256().hexdigest(), ["ends_sha256"])


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 8-part product quantisation codes, squared errors per embedding and per label, and a codebook digest."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    codebooks = Codebooks.fit(vectors)
    encoded = materialize(codebooks.encode(vectors, ["vec_id", "label"]))
    label_errors = materialize(
        encoded.groupBy("label").agg(F.try_sum("error").alias("label_error"))
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.ravel().tolist())).encode()
    ).hexdigest()
    return join_lookup(encoded, label_errors, ["label"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
