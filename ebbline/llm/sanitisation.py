"""Redact personal data and the terms that could re-identify it.

Masking an address is of little use if a rare name next to it still identifies its owner, so terms with a high
`disclosure` score for a protected entity are generalised or removed. Protected entities are the values of all direct
identifiers and secrets, plus any phrases listed in the policy.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ebbline.llm.disclosure import DisclosureThresholds, find_disclosing_terms
from ebbline.llm.identifiers import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_identifiers,
    find_concatenated_numbers,
    find_secrets,
)
from ebbline.llm.selection import (
    KEY,
    left_join_details,
    null_safe_hash,
    row_hash,
    prefilter_by_keys,
)
from ebbline.llm.words import (
    TERM,
    families,
    hash_strings,
    hash_tokens,
    map_texts,
    split_terms,
    text_slices,
    clean_text,
)
from ebbline.storage.scratch import keeps_only_result, materialize

# Tie-break order for spans with the same start offset.
SPAN_KINDS = (*KINDS, "number", "secret", "protected", "removed", "generalised")

_MENTIONS_SCHEMA = "array<struct<entity: long, near: array<long>>>"
_TEXT_MENTIONS_SCHEMA = (
    f"array<struct<family: long, terms: array<long>, mentions: {_MENTIONS_SCHEMA}>>"
)
_SANITISED_SCHEMA = (
    "struct<text: string, spans: array<struct<kind: string, start: long, end: long>>>"
)


@dataclass(frozen=True)
class SanitisationPolicy:
    # Names or other phrases to protect in addition to direct identifiers. Matching is case-insensitive.
    protected: tuple[str, ...] = ()
    # Context window: the number of terms on each side of an entity that count as near it.
    window: int = 8
    # Disclosure scores at or above which a term is replaced by its word class, or removed.
    generalise_at: float = 0.95
    remove_at: float = 0.99
    evidence: DisclosureThresholds = DisclosureThresholds()
    # Texts are grouped by each of these columns separately, if present. All texts also form one global group.
    circles: tuple[str, ...] = ("lang", "source")

    def mentions(self, text: str) -> list[Span]:
        """Return the spans of all protected entity mentions in the text."""
        spans = [
            *find_identifiers(text),
            *find_concatenated_numbers(text),
            *find_secrets(text),
        ]
        if self.protected:
            pattern = regex.compile(
                r"(?<!\w)\L<phrases>(?!\w)", regex.IGNORECASE, phrases=self.protected
            )
            spans += [
                Span("protected", *match.span()) for match in pattern.finditer(text)
            ]
        return spans

    def may_mention(self, texts: pa.Array) -> np.ndarray:
        """Return a prefilter mask that is False only for texts guaranteed to have no mentions."""
        return np.asarray(pc.match_substring_regex(texts, PREFILTER_PATTERN)) | bool(
            self.protected
        )


def find_personal_data(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return each row's `doc_id`, sanitised `text`, and the `spans` (kind, start, end) replaced in the original.

    Span offsets are in code points, and spans are sorted by start, then by `SPAN_KINDS` order. Identifiers of different
    kinds may overlap; term spans never overlap another span. Texts without spans, including null and empty ones, are
    returned unchanged. Duplicate rows get the same result.
    """
    lexicon = revealing_terms(docs, policy)
    return _sanitise_documents(docs.select("doc_id", "text"), lexicon, policy).select(
        "document.*", "spans"
    )


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Sanitise `text` as in `find_personal_data`, preserving all rows and other columns."""
    return _sanitise_documents(docs, revealing_terms(docs, policy), policy).select(
        "document.*"
    )


@keeps_only_result
def revealing_terms(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return the hash of each `term` that reaches `generalise_at` for any entity, with its maximum `disclosure`.

    A term co-occurs with an entity when both appear in the same text. Duplicate and near-duplicate texts add no
    evidence: they count as a single mention. No term discloses an entity that appears in most texts of its language
    or source, such as an address in a footer.
    """
    group_ids = F.array(
        null_safe_hash(),
        *[null_safe_hash(name) for name in policy.circles if name in docs.columns],
    ).alias("circles")
    extract = partial(
        _extract_mentions,
        policy,
        to_arrow_type(DataType.fromDDL(_TEXT_MENTIONS_SCHEMA)),
    )
    extracted = map_texts(
        docs.select("text", group_ids),
        ["circles"],
        extract,
        f"described {_TEXT_MENTIONS_SCHEMA}",
    )
    with_mentions = extracted.select("circles", F.inline("described"))
    texts = materialize(
        with_mentions.withColumn("row", F.monotonically_increasing_id())
    )
    term_counts = docs.select(clean_text().alias("text")).mapInArrow(
        _count_terms, "term long, texts long"
    )
    doc_frequencies = materialize(
        term_counts.groupBy("term")
        .agg(F.sum("texts").alias("holding"))
        .where("holding > 1")
    )
    group_sizes = materialize(
        docs.select(F.posexplode(group_ids).alias("place", "circle"))
        .groupBy("place", "circle")
        .count()
    )
    return find_disclosing_terms(
        texts, doc_frequencies, group_sizes, policy.generalise_at, policy.evidence
    )


def _sanitise_documents(
    docs: DataFrame, lexicon: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return each row as a `document` struct with sanitised text, along with its redacted `spans`."""
    occurrences, _ = prefilter_by_keys(
        _distinct_terms(docs.select("doc_id", "text", row_hash())), lexicon, "term"
    )
    kind = (
        F.when(F.col("disclosure") >= policy.remove_at, "removed")
        .otherwise("generalised")
        .alias("kind")
    )
    terms = F.collect_set(F.struct("term", kind)).alias("terms")
    terms_by_doc = occurrences.join(lexicon, "term").groupBy(*KEY).agg(terms)
    result_type = to_arrow_type(DataType.fromDDL(_SANITISED_SCHEMA))

    @F.arrow_udf(_SANITISED_SCHEMA)
    def sanitise_batch(texts: pa.Array, terms: pa.Array) -> pa.Array:
        results = [{"spans": []}] * len(texts)
        for row in np.flatnonzero(
            policy.may_mention(texts) | np.asarray(terms.is_valid())
        ):
            term_kinds = {
                entry["term"]: entry["kind"] for entry in terms[row].as_py() or []
            }
            results[row] = _sanitise_text(texts[row].as_py(), term_kinds, policy)
        return pa.array(results, result_type)

    rows = left_join_details(docs, materialize(terms_by_doc)).withColumn(
        "text", F.col("document.text")
    )
    rows = rows.withColumn("result", sanitise_batch(clean_text(), "terms"))
    document = F.col("document").withField("text", F.coalesce("result.text", "text"))
    return rows.select(document.alias("document"), "result.spans")


def _distinct_terms(docs: DataFrame) -> DataFrame:
    def extract_term_hashes(texts: pa.Array) -> list[pa.Array]:
        return [hash_tokens(*split_terms(texts)).distinct().to_arrow()]

    return map_texts(docs, KEY, extract_term_hashes, "terms array<long>").select(
        *KEY, F.explode("terms").alias("term")
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        terms, vocabulary = split_terms(batch["text"])
        doc_frequencies = np.bincount(
            terms.distinct().values, minlength=len(vocabulary)
        )
        yield pa.record_batch(
            {"term": hash_strings(vocabulary), "texts": doc_frequencies}
        )


def _extract_mentions(
    policy: SanitisationPolicy, result_type: pa.DataType, texts: pa.Array
) -> list[pa.Array]:
    """Extract the near-duplicate group, distinct terms, and entities with context terms of each text with mentions."""
    rows = np.flatnonzero(policy.may_mention(texts))
    candidates = texts.take(rows)
    hashes = hash_tokens(*split_terms(candidates))
    results = [[]] * len(texts)
    for i, (text, duplicate_group) in enumerate(
        zip(candidates.to_pylist(), families(hashes), strict=True)
    ):
        if spans := policy.mentions(text):
            contexts = [
                (entity, list(terms))
                for entity, terms in _get_context_terms(
                    text, spans, policy.window
                ).items()
            ]
            results[rows[i]] = [(duplicate_group, np.unique(hashes[i]), contexts)]
    return [pa.array(results, result_type)]


def _get_context_terms(
    text: str, spans: list[Span], window: int
) -> dict[int, set[int]]:
    starts, ends, terms = _locate_terms(text)
    entities = hash_strings(
        pa.array(
            [
                _normalize_entity(text[span.start : span.end], span.kind)
                for span in spans
            ]
        )
    )
    contexts = {}
    for span, entity in zip(spans, entities.tolist(), strict=True):
        first = np.searchsorted(ends, span.start, "right")
        last = np.searchsorted(starts, span.end)
        contexts.setdefault(entity, set()).update(
            terms[max(first - window, 0) : last + window].tolist()
        )
    return contexts


def _normalize_entity(mention: str, kind: str) -> str:
    """Return a canonical key shared by all formats of the same address or number."""
    return kind + (
        regex.sub("[^0-9]", "", mention)
        if kind in ("card", "phone")
        else mention.lower()
    )


def _locate_terms(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start offsets, end offsets and hashes of the terms in a text."""
    parts = regex.split(f"({TERM})", text)
    bounds = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)))
    return (
        bounds[:-1:2].copy(),
        bounds[1::2].copy(),
        hash_strings(pc.utf8_lower(pa.array(parts[1::2], pa.string()))),
    )


def _sanitise_text(
    text: str, term_kinds: Mapping[int, str], policy: SanitisationPolicy
) -> dict:
    spans = policy.mentions(text)
    if term_kinds:
        spans += list(_find_term_spans(text, term_kinds, spans))
    spans.sort(key=lambda span: (span.start, SPAN_KINDS.index(span.kind)))
    return {
        "text": "".join(_mask_spans(text, spans)) if spans else None,
        "spans": spans,
    }


def _find_term_spans(
    text: str, term_kinds: Mapping[int, str], mentions: Iterable[Span]
) -> Iterator[Span]:
    in_mention = np.zeros(len(text), bool)
    for span in mentions:
        in_mention[span.start : span.end] = True
    starts, ends, terms = _locate_terms(text)
    for i in np.flatnonzero(np.isin(terms, list(term_kinds))):
        if not in_mention[starts[i] : ends[i]].any():
            yield Span(term_kinds[terms[i]], int(starts[i]), int(ends[i]))


def _mask_spans(text: str, spans: Iterable[Span]) -> Iterator[str]:
    """Yield the segments of the masked text. Overlapping spans share the first span's placeholder."""
    cursor = 0
    for kind, start, end in spans:
        if start >= cursor:
            yield text[cursor:start]
            yield f"[{(_classify_term(text[start:end]) if kind == 'generalised' else kind).upper()}]"
        cursor = max(cursor, end)
    yield text[cursor:]


def _classify_term(term: str) -> str:
    return "number" if term.isnumeric() else "name" if term[0].isupper() else "word"
