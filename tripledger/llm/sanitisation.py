"""Redaction of personal data (PII) and of terms that could be used to re-identify it.

Implements information-theoretic sanitisation (Sanchez and Batet, "C-sanitized", JASIST 2016). The
protected entities are the identifiers found in the corpus. An entity c has information content
-log p(c), and its pointwise mutual information (PMI) with a term t is log(p(c | t) / p(c)), with
probabilities estimated from document frequencies. A term's *disclosure* is its PMI divided by the
information content: 1 if it occurs only with c, 0 if it is independent of c. A term above the
disclosure threshold is generalised to its stem throughout the corpus, or removed if the stem also
exceeds the threshold.
"""

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripledger.llm.batches import map_texts, text_or_empty
from tripledger.llm.identifiers import PREFILTER_PATTERN, KINDS, find_identifiers
from tripledger.llm.words import TokenizedTexts, mix64
from tripledger.operators.skew import salted_join
from tripledger.sources.folders import materialize

TERM_KIND = "term"
SPAN_KINDS = (*KINDS, TERM_KIND)
STEM_CHARACTERS = 3

_FILTER_BITS = 25
# Maximum size of the stop list of frequent safe terms sent to each task.
_MAX_COMMON_TERMS = 1 << 18
# The checksum distinguishes spans from different texts that share a doc_id.
_DOCUMENT_KEY = ["doc_id", "text_crc32"]
_MENTION_FIELDS = {
    "doc_id": "long",
    "text_crc32": "long",
    "kind": "string",
    "start": "int",
    "end": "int",
    "entity": "binary",
    "terms": "array<long>",
}


def _terms(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash keys of the words and of their stems. Both are counted as terms."""
    return words.keys().view(np.int64), words.stem_keys(STEM_CHARACTERS).view(np.int64)


class _TermFilter:
    """A fixed-size bitmap for approximate term membership, with possible false positives.

    This is only a prefilter to avoid shuffling unmatched rows; a later join does the exact match.
    Tens of millions of terms saturate the bitmap, but terms in `stopped` are always rejected.
    """

    def __init__(self, terms: DataFrame, stopped: Sequence[int] = ()) -> None:
        self._stopped = pd.Index(stopped, np.int64)
        bit = F.shiftrightunsigned("term", 64 - _FILTER_BITS).alias("bit")
        bitmap_blocks = (
            terms.select(bit)
            .groupBy(F.shiftright("bit", 6).alias("place"))
            .agg(F.expr("bit_or(shiftleft(1L, CAST(bit % 64 AS int))) AS bits"))
            .toArrow()
        )
        self._bits = np.zeros(1 << (_FILTER_BITS - 6), np.int64)
        self._bits[bitmap_blocks["place"].to_numpy()] = bitmap_blocks["bits"].to_numpy()

    def passing(self, terms: np.ndarray) -> np.ndarray:
        """Return the indices of the terms that pass the filter."""
        bit = (terms.view(np.uint64) >> (64 - _FILTER_BITS)).view(np.int64)
        hits = np.flatnonzero(self._bits[bit >> 6] >> (bit & 63) & 1)
        return hits[self._stopped.get_indexer(terms[hits].view(np.int64)) < 0]


def _extract_mentions(documents: DataFrame) -> DataFrame:
    """Return one row per identifier mention. A document's first row lists its distinct terms."""

    def extract_batch(doc_ids: np.ndarray, texts: pa.Array) -> dict:
        candidate_rows = np.flatnonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        )
        words = TokenizedTexts(texts.take(candidate_rows))
        mentions = []
        terms = np.stack(_terms(words), axis=1)
        for row, word_start, word_end in zip(
            candidate_rows, words.bounds, words.bounds[1:]
        ):
            text = texts[row].as_py()
            checksum = zlib.crc32(text.encode())
            for mention_idx, (kind, start, end, value) in enumerate(
                find_identifiers(text)
            ):
                entity = xxhash.xxh128_digest(f"{kind}:{value}")
                doc_terms = (
                    []
                    if mention_idx
                    else np.unique(terms[word_start:word_end]).tolist()
                )
                mentions.append(
                    (doc_ids[row], checksum, kind, start, end, entity, doc_terms)
                )
        return {
            name: [row[i] for row in mentions] for i, name in enumerate(_MENTION_FIELDS)
        }

    return map_texts(
        documents, extract_batch, ", ".join(map(" ".join, _MENTION_FIELDS.items()))
    )


def _compute_document_frequencies(
    documents: DataFrame, term_filter: _TermFilter
) -> DataFrame:
    """Compute the corpus-wide document frequency of each term that passes `term_filter`."""

    def count_terms(_: np.ndarray, texts: pa.Array) -> dict:
        words = TokenizedTexts(texts)
        terms = np.concatenate(_terms(words))
        text_idx = np.tile(words.owners(), 2)
        hits = term_filter.passing(terms)
        term_doc_keys = mix64(terms[hits].view(np.uint64)) + text_idx[hits].view(
            np.uint64
        )
        counts = pd.Series(terms[hits])[
            ~pd.Index(term_doc_keys).duplicated()
        ].value_counts()
        return {"term": counts.index.to_numpy(), "count": counts.to_numpy()}

    counts = map_texts(documents, count_terms, "term long, count long")
    return counts.groupBy("term").agg(F.sum("count").alias("with_term"))


def _find_risky_terms(
    documents: DataFrame, mentions: DataFrame, max_disclosure: float, min_texts: int
) -> DataFrame:
    """Find terms whose disclosure of some entity exceeds `max_disclosure`.

    The term and the entity must co-occur in at least `min_texts` distinct texts.
    """
    n_docs = F.count_distinct(*_DOCUMENT_KEY)
    n_texts = F.count_distinct("text_crc32").alias("texts")
    # Add one so the information content stays positive for an entity found in every document.
    information = F.log((documents.count() + 1) / n_docs).alias("information")
    entities = materialize(
        mentions.groupBy("entity")
        .agg(F.count("*").alias("mentions"), information, n_texts)
        .where(F.col("texts") >= min_texts)
        .drop("texts")
    )
    # A term above this document frequency is safe even if it co-occurs with every mention of the
    # entity. Pruning these early eliminates most of a document's entity-term pairs.
    max_doc_freq = (
        F.col("mentions") * F.exp((1 - max_disclosure) * F.col("information")) + 1
    )
    entity_mentions = mentions.select(*_DOCUMENT_KEY, "entity")
    doc_entities = materialize(
        salted_join(entity_mentions, entities, ["entity"], "mentions", ["doc_id"])
        .dropna()
        .withColumn("ceiling", max_doc_freq)
        .groupBy(_DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("ceiling", "entity", "information")).alias("own"))
    )
    doc_terms = mentions.where(F.size("terms") > 0).select(*_DOCUMENT_KEY, "terms")
    limits = doc_entities.select(
        *_DOCUMENT_KEY, F.array_max("own.ceiling").alias("ceiling")
    )
    terms = (
        doc_terms.join(limits, _DOCUMENT_KEY)
        .withColumn("term", F.explode("terms"))
        .drop("terms")
    )
    doc_freqs = _compute_document_frequencies(documents, _TermFilter(terms))
    doc_freqs = materialize(doc_freqs.where(F.col("with_term") >= min_texts))
    candidates = (
        salted_join(terms, doc_freqs, ["term"], "with_term", ["doc_id"])
        .where("with_term <= ceiling")
        .drop("ceiling")
    )
    disclosure = 1 + F.log(F.col("together") / F.col("with_term")) / F.col(
        "information"
    )
    return (
        candidates.join(
            doc_entities.select(*_DOCUMENT_KEY, F.inline("own")), _DOCUMENT_KEY
        )
        .where("with_term <= ceiling")
        .groupBy("entity", "information", "term", "with_term")
        .agg(F.count("*").alias("together"), n_texts)
        .where((F.col("texts") >= min_texts) & (disclosure > max_disclosure))
        .select("term", "with_term")
        .distinct()
    )


def _find_common_safe_terms(mentions: DataFrame, risky_terms: DataFrame) -> np.ndarray:
    """Return safe terms whose relative frequency in `mentions` exceeds 1 / `_MAX_COMMON_TERMS`."""
    total = mentions.agg(F.sum(F.size("terms"))).first()[0] or 0
    counts = mentions.select(F.explode("terms").alias("term")).groupBy("term").count()
    common_terms = counts.where(F.col("count") > total // _MAX_COMMON_TERMS)
    return (
        common_terms.join(risky_terms, "term", "left_anti").toArrow()["term"].to_numpy()
    )


def _find_term_spans(
    documents: DataFrame, risky_terms: DataFrame, safe_terms: np.ndarray
) -> DataFrame:
    """Return the span and replacement for every occurrence of a risky word.

    The common `safe_terms` make up most of any text and are filtered out before the shuffle.
    """
    term_filter = _TermFilter(risky_terms, stopped=safe_terms)

    def find_candidate_spans(doc_ids: np.ndarray, texts: pa.Array) -> dict:
        words = TokenizedTexts(texts)
        candidate_rows = np.unique(words.owners()[term_filter.passing(words.keys())])
        doc_ids = doc_ids[candidate_rows]
        texts = texts.take(candidate_rows)
        words = TokenizedTexts(texts)
        raw_texts = texts.to_pylist()
        (terms, stems), (starts, ends), text_idx = (
            _terms(words),
            words.spans(),
            words.owners(),
        )
        hits = term_filter.passing(terms)
        prefixes = [
            raw_texts[i][s : s + STEM_CHARACTERS]
            for i, s in zip(text_idx[hits], starts[hits])
        ]
        checksums = np.array(
            [zlib.crc32(text.encode()) for text in raw_texts], np.int64
        )
        return {
            "doc_id": doc_ids[text_idx[hits]],
            "text_crc32": checksums[text_idx[hits]],
            "start": starts[hits],
            "end": ends[hits],
            "term": terms[hits],
            "stem": stems[hits],
            "head": prefixes,
        }

    schema = "doc_id long, text_crc32 long, start int, end int, term long, stem long, head string"
    candidates = map_texts(documents, find_candidate_spans, schema)
    risky_words = salted_join(
        candidates, risky_terms, ["term"], "with_term", ["doc_id"]
    ).dropna()
    risky_stems = risky_terms.toDF("stem", "with_stem")
    joined = salted_join(risky_words, risky_stems, ["stem"], "with_stem", ["doc_id"])
    stem_is_safe = F.isnull("with_stem") & (
        F.col("end") - F.col("start") > STEM_CHARACTERS
    )
    replacement = F.when(stem_is_safe, F.concat("head", F.lit("*"))).otherwise("")
    return joined.select(
        *_DOCUMENT_KEY,
        "start",
        "end",
        F.lit(TERM_KIND).alias("kind"),
        replacement.alias("replacement"),
    )


def find_personal_data(
    documents: DataFrame, max_disclosure: float = 0.95, min_texts: int = 2
) -> DataFrame:
    """Return `doc_id`, `text_crc32` and `spans` for the documents that need redaction.

    Each span has a `kind` from `SPAN_KINDS`, `start` and `end` offsets in code points, and a
    `replacement`. Spans are sorted by start, then kind. A term and an entity co-occur if they
    appear in the same document. They must co-occur in at least `min_texts` distinct texts;
    otherwise every rare word in a document would appear to disclose its identifiers. All counts
    are corpus-wide.
    """
    mentions = materialize(_extract_mentions(documents))
    risky_terms = materialize(
        _find_risky_terms(documents, mentions, max_disclosure, min_texts)
    )
    terms = _find_term_spans(
        documents, risky_terms, _find_common_safe_terms(mentions, risky_terms)
    )
    placeholder = F.format_string("[%s]", "kind").alias("replacement")
    identifiers = mentions.select(*_DOCUMENT_KEY, "start", "end", "kind", placeholder)
    kind_order = F.array_position(F.lit(list(SPAN_KINDS)), F.col("kind")).alias("order")
    span = F.struct("start", kind_order, "end", "kind", "replacement")
    return (
        _drop_covered_terms(identifiers.unionByName(terms))
        .groupBy(_DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set(span)).alias("spans"))
        .withColumn("spans", F.transform("spans", lambda s: s.dropFields("order")))
    )


def _drop_covered_terms(spans: DataFrame) -> DataFrame:
    """Drop term spans that are fully contained in an identifier span."""
    is_identifier = F.col("kind") != TERM_KIND
    window = Window.partitionBy(_DOCUMENT_KEY).orderBy("start")
    covered_end = F.max(F.when(is_identifier, F.col("end")).otherwise(0)).over(window)
    return spans.withColumn("kept", is_identifier | (F.col("end") > covered_end)).where(
        "kept"
    )


def _replace_spans(text: str, spans: list[dict]) -> str:
    parts, offset = [], 0
    for span in spans:
        if span["end"] > offset:
            parts += text[offset : span["start"]], span["replacement"]
            offset = span["end"]
    return "".join([*parts, text[offset:]])


def _redact_spans(text: Column, spans: Column) -> Column:
    @F.arrow_udf("string")
    def redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [text and _replace_spans(text, doc_spans) for text, doc_spans in rows],
            pa.string(),
        )

    return redact(text, spans)


def sanitise(documents: DataFrame, **options: float) -> DataFrame:
    """Return `doc_id`, the sanitised `text` and the `spans` in the original text for every row.

    `options` are passed to `find_personal_data`. Texts are scanned in full, regardless of length.
    Null and empty texts are returned unchanged, with no spans. Overlapping identifiers are redacted
    together. Duplicate rows are each sanitised but do not increase a term's disclosure. Different
    texts that share an id get their own spans. Rows with a null id are dropped, and empty input
    produces an empty result.
    """
    documents = documents.select("doc_id", "text").dropna(subset="doc_id")
    keyed = documents.withColumn("text_crc32", F.crc32(text_or_empty()))
    joined = keyed.join(find_personal_data(documents, **options), _DOCUMENT_KEY, "left")
    spans = F.coalesce("spans", F.array())
    redacted_text = _redact_spans(F.make_valid_utf8("text"), spans)
    return joined.select("doc_id", redacted_text.alias("text"), spans.alias("spans"))
