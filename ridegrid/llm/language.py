"""Word-level language identification with support for code-switched text.

A linear-chain conditional random field (CRF) combines each word's affixes, character n-grams and
lexicon entry with the languages of its neighbours. A document's language is the one with the
highest expected word count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridegrid.llm.batches import (
    Batches,
    TokenizedWords,
    flatten_bytes,
    hash_strings,
    to_list_array,
    map_arrow_batches,
    lengths_to_offsets,
    concat_ranges,
    lengths_to_row_indices,
    split_batches,
    split_words,
    to_struct_array,
)
from ridegrid.llm.corpus import bounded_sample, select_texts
from ridegrid.llm.crf import LinearChainCRF, HashedFeatures, fit_crf
from ridegrid.plans.lineage import checkpoint

UNDETERMINED_LANGUAGE = "und"

SLOT_BITS = 17
MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4
PHRASE_CHARACTERS = 160

_LEXICON_GRADES = 4
_HASH_FACTOR = 0x9E3779B1
_SCHEMA = (
    "doc_id bigint, lang string, score double, "
    "segments array<struct<lang: string, first_word: bigint, n_words: bigint>>"
)


@dataclass(frozen=True)
class Lexicon:
    """Sorted word hashes, with entries encoding each word's top language and a confidence level."""

    words: np.ndarray
    entries: np.ndarray

    def look_up(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's lexicon entry, or 0 for out-of-vocabulary words."""
        hashes = hash_strings(vocabulary).view(np.int64)
        indices = np.searchsorted(self.words, hashes)
        is_known = np.append(self.words, 0)[indices] == hashes
        return np.where(is_known, np.append(self.entries, 0)[indices], 0)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    lexicon: Lexicon
    chain: LinearChainCRF

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang``, ``score`` and ``segments`` per row, based only on the text.

        Words are whitespace-delimited tokens that contain a letter. ``score`` is the expected
        fraction of words in ``lang``. ``segments`` are runs of words with the same most likely
        language, with fields ``lang``, ``first_word`` (zero-based) and ``n_words``.

        Null texts and texts without letters get ``und`` with score 0, as do all texts if the model
        has no languages. Ties are broken alphabetically. Each text is decoded as a single sequence
        regardless of length. Duplicate input rows produce duplicate output rows.
        """

        def label_batches(batches: Batches) -> Batches:
            return map(self._label, split_batches(batches, "text"))

        return map_arrow_batches(select_texts(docs), label_batches, _SCHEMA)

    def _label(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        words = _extract_normalized_words(batch["text"])
        if not self.languages:
            words = words.only(np.zeros(len(words.vocabulary), bool))
        scores = self.chain.scores(_extract_features(words.vocabulary, self.lexicon))
        marginals, _ = self.chain.forward_backward(scores[words.ids], words.counts)

        lang_codes = pa.array([*self.languages, UNDETERMINED_LANGUAGE])
        doc_indices = lengths_to_row_indices(words.counts)
        expected_counts = np.stack(
            [np.bincount(doc_indices, column, len(batch)) for column in marginals.T],
            axis=1,
        )
        word_labels = marginals.argmax(axis=1)
        positions = concat_ranges(0, words.counts)
        segment_starts = np.flatnonzero(
            (positions == 0) | (word_labels != np.roll(word_labels, 1))
        )
        segments = to_struct_array(
            lang=lang_codes.take(word_labels[segment_starts]),
            first_word=positions[segment_starts],
            n_words=np.diff(segment_starts, append=len(positions)),
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "lang": lang_codes.take(
                    np.where(
                        words.counts,
                        expected_counts.argmax(axis=1),
                        len(lang_codes) - 1,
                    )
                ),
                "score": np.minimum(
                    expected_counts.max(axis=1) / np.maximum(words.counts, 1), 1.0
                ),
                "segments": to_list_array(
                    segments,
                    np.bincount(doc_indices[segment_starts], minlength=len(batch)),
                ),
            }
        )


def fit_language_model(
    docs: DataFrame,
    lexicon_words: int = 50_000,
    sample_docs: int = 2000,
    sample_phrases: int = 8000,
    epochs: int = 3,
) -> LanguageModel:
    """Train a model on documents labelled with ``lang``, ignoring those with a null label.

    The lexicon holds the ``lexicon_words`` most frequent words, counted over all documents. The
    CRF is fitted on at most ``sample_phrases`` phrases of up to ``PHRASE_CHARACTERS`` characters,
    drawn from anywhere in at most ``sample_docs`` documents and balanced across languages.
    Word-level labels come from randomly concatenating phrases into code-switched sequences.
    """
    labelled_df = select_texts(docs, "lang").filter(F.col("lang").isNotNull())
    phrase_pattern = (
        rf"(?s).{{1,{PHRASE_CHARACTERS}}}(?=\s|\z)|.{{1,{PHRASE_CHARACTERS}}}"
    )
    phrases_df = (
        checkpoint(bounded_sample(labelled_df, sample_docs, "doc_id", per="lang"))
        .select(
            "doc_id",
            "lang",
            F.posexplode(F.regexp_extract_all("text", F.lit(phrase_pattern), 0)),
        )
        .toDF("doc_id", "lang", "place", "text")
        .filter(F.col("text").rlike(r"\p{L}"))
    )
    sample = bounded_sample(
        phrases_df, sample_phrases, "doc_id", "place", per="lang"
    ).collect()
    languages = tuple(sorted({phrase.lang for phrase in sample}))
    lexicon = _build_lexicon(labelled_df, languages, lexicon_words)

    words = _extract_normalized_words(
        pa.array([phrase.text for phrase in sample], pa.string())
    )
    phrase_labels = np.array(
        [languages.index(phrase.lang) for phrase in sample], np.int64
    )
    # Truncate the middle phrase of every three so that training also covers short switches.
    phrase_lengths = words.counts.copy()
    phrase_lengths[1::3] = np.ceil(
        phrase_lengths[1::3]
        * np.random.default_rng(0).random(len(phrase_lengths[1::3]))
    )
    crf = fit_crf(
        _extract_features(words.vocabulary, lexicon),
        items=words.ids[
            concat_ranges(lengths_to_offsets(words.counts)[:-1], phrase_lengths)
        ],
        labels=np.repeat(phrase_labels, phrase_lengths),
        lengths=np.add.reduceat(phrase_lengths, np.arange(0, len(phrase_lengths), 3)),
        shape=(max(len(languages), 1), 1 << SLOT_BITS),
        epochs=epochs,
    )
    return LanguageModel(languages, lexicon, crf)


def _extract_normalized_words(texts: pa.Array) -> TokenizedWords:
    """Split texts into lowercase words, strip non-letters and drop words that become empty."""
    words = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"\PL+", ""
    )
    encoded = normalized.dictionary_encode()
    words = TokenizedWords(
        encoded.indices.to_numpy()[words.ids], encoded.dictionary, words.counts
    )
    return words.only(pc.binary_length(words.vocabulary).to_numpy() > 0)


def _extract_features(vocabulary: pa.Array, lexicon: Lexicon) -> HashedFeatures:
    """Hash each word's character n-grams, prefixes, suffixes and lexicon entry into features."""
    text = flatten_bytes(vocabulary)[0].tobytes().decode()
    lengths = pc.utf8_length(vocabulary).to_numpy().astype(np.int64)
    # Zero padding marks word boundaries and keeps n-grams from spanning adjacent words.
    padding = max(MAX_NGRAM_LENGTH, MAX_AFFIX_LENGTH)
    starts = lengths_to_offsets(lengths + padding) + padding
    code_points = np.zeros(starts[-1], np.uint32)
    starts = starts[:-1]
    char_positions = concat_ranges(starts, lengths)
    code_points[char_positions] = np.frombuffer(text.encode("utf-32-le"), "<u4")

    ngrams = []
    word_features = [lexicon.look_up(vocabulary).astype(np.uint32)]
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for size in range(1, padding + 1):
        hashes = (hashes[:-1] ^ (hashes[:-1] >> 15)) * _HASH_FACTOR + code_points[
            size - 1 :
        ]
        if size <= MAX_NGRAM_LENGTH:
            ngrams.append(hashes[char_positions])
        if size <= MAX_AFFIX_LENGTH:
            word_features += [
                hashes[starts] * 3 + 1,
                hashes[starts + lengths - size] * 5 + 2,
            ]

    counts = len(ngrams) * lengths + len(word_features)
    ends = np.repeat(len(ngrams) * np.cumsum(lengths), len(word_features))
    keys = np.insert(
        np.stack(ngrams, 1).reshape(-1), ends, np.stack(word_features, 1).reshape(-1)
    )
    return HashedFeatures(
        ((keys * _HASH_FACTOR) >> (32 - SLOT_BITS)).astype(np.intp), counts
    )


def _build_lexicon(
    labelled_df: DataFrame, languages: tuple[str, ...], max_words: int
) -> Lexicon:
    label = F.array_position(
        F.lit(list(languages)).cast("array<string>"), F.col("lang")
    )
    texts_df = labelled_df.select(label.alias("label"), "text").filter(
        F.col("label") > 0
    )
    counts_df = map_arrow_batches(
        texts_df, _count_words, "label bigint, word bigint, uses bigint"
    )
    counts_df = checkpoint(
        counts_df.groupBy("label", "word").agg(F.sum("uses").alias("uses"))
    )
    totals_df = counts_df.groupBy("label").agg(F.sum("uses").alias("total"))
    frequency = F.col("uses") / F.col("total")
    confidence = F.ceil(_LEXICON_GRADES * F.max(frequency) / F.sum(frequency))
    entry = (
        F.max(F.struct(frequency, "label")).label * (_LEXICON_GRADES + 1) + confidence
    )
    top_words_df = (
        counts_df.filter(F.col("uses") > 1)
        .join(F.broadcast(totals_df), "label")
        .groupBy("word")
        .agg(entry.alias("entry"), F.max(frequency).alias("rate"))
        .orderBy(F.desc("rate"), "word")
        .limit(max_words)
    )
    table = checkpoint(top_words_df).toArrow().sort_by("word")
    return Lexicon(table["word"].to_numpy(), table["entry"].to_numpy())


def _count_words(batches: Batches) -> Batches:
    for batch in split_batches(batches, "text", 8 << 20):
        words = _extract_normalized_words(batch["text"])
        labels = np.repeat(batch["label"].to_numpy(), words.counts)
        pairs, counts = np.unique(labels << 32 | words.ids, return_counts=True)
        hashes = hash_strings(words.vocabulary).view(np.int64)
        yield pa.record_batch(
            {"label": pairs >> 32, "word": hashes[pairs & 0xFFFFFFFF], "uses": counts}
        )
