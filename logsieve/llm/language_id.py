"""Word-based language identification with backoff to character n-grams.

The method follows Jauhiainen, Lindén and Jauhiainen, "HeLI, a Word-Based Backoff Method for
Language Identification" (2016). A known word is scored by its log frequency in each language, with
a penalty where it is unseen. An out-of-vocabulary (OOV) word gets the mean score of its longest
known n-grams. A text is assigned the language with the highest mean score over all its words.

The word and n-gram tables stay distributed. A lexicon of the most frequent words is shipped with
each task, and the rest are looked up by joins, once per distinct word. Scores are summed as
integers, so both lookup paths give identical results.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    create_map,
    element_at,
    exp,
    explode,
    floor,
    inline,
    isnull,
    lit,
    log,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from logsieve.llm.arrays import as_lists, concat_ranges, rows_as_lists, start_offsets
from logsieve.llm.batches import map_batches, limit_arrow_batch_bytes
from logsieve.llm.tables import top_k_by_weight, exclude_documents
from logsieve.llm.words import Words, lookup_indices
from logsieve.plans.joins import join_lookup, join_salted
from logsieve.plans.scratch import stored

UNDETERMINED = "und"

# Longer words are always looked up by the join, which caps the lexicon's size in bytes.
_MAX_LISTED_BYTES = 64
# Assumed frequency of an unseen string, relative to a single occurrence in the largest language.
_UNSEEN_FACTOR = 0.1
_UNITS_PER_NAT = 2**16


@dataclass(frozen=True)
class _Lexicon:
    """Sparse table of gains over the unseen penalty. Word `i` occurs in `sizes[i]` languages."""

    words: pa.Array
    sizes: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table) -> "_Lexicon":
        entries = entries.sort_by("string")
        words = entries["string"].combine_chunks().dictionary_encode()
        sizes = np.bincount(words.indices.to_numpy()).astype(np.int32)
        languages, gains = (entries[name].to_numpy() for name in ("language", "gain"))
        return cls(words.dictionary, sizes, languages, gains)

    def look_up(
        self, words: pa.Array, num_languages: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the words in the lexicon and a language-by-word matrix of gains."""
        indices = lookup_indices(words, self.words)
        hits = np.flatnonzero(indices >= 0)
        sizes = self.sizes[indices[hits]]
        entries = concat_ranges(start_offsets(self.sizes)[indices[hits]], sizes)
        gains = np.zeros((num_languages, len(words)), np.int32)
        gains[self.languages[entries], np.repeat(hits, sizes)] = self.gains[entries]
        return indices >= 0, gains


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language identification model.

    `words` and `grams` hold each known `string` and a map of its `gains` over the unseen penalty in
    the languages where it occurs, keyed by index into `languages`. N-grams also have a `length`.
    """

    languages: tuple[str, ...]
    longest_gram: int
    words: DataFrame
    grams: DataFrame
    lexicon: _Lexicon

    def identify(self, documents: DataFrame) -> DataFrame:
        """Return `doc_id`, `text_hash`, `language` and `score` for each row, including duplicates.

        The score is the probability of that language for the text's average word. It is near 1 for
        plain prose and approaches uniform for mixed texts and unknown scripts. Ties go to the
        language that sorts first. Null texts and texts without letters get `und` with score 0, as
        do all texts if the model has no languages. Long inputs are not truncated, and other columns
        are ignored.
        """
        texts = documents.select("doc_id", xxhash64("text").alias("text_hash"), "text")
        unknown = struct(lit(UNDETERMINED).alias("language"), lit(0.0).alias("score"))
        if not self.languages:
            return texts.select("doc_id", "text_hash", inline(array(unknown)))

        with limit_arrow_batch_bytes(texts.sparkSession):
            scored_df = stored(self._by_lexicon(texts), "worded-texts")
        extra_gains = array(*map(_total_gain, range(len(self.languages)))).alias(
            "further"
        )
        joined_df = scored_df.join(
            self._unlisted_gains(scored_df).groupBy("row").agg(extra_gains),
            "row",
            "left",
        )
        sums = coalesce(zip_with("sums", "further", lambda x, y: x + y), "sums")

        max_gain = array_max("sums")
        num_words = col("n_words")
        odds = transform(
            "sums", lambda x: exp((x - max_gain) / num_words / _UNITS_PER_NAT)
        )
        score = 1 / aggregate(odds, lit(0.0), lambda acc, x: acc + x)
        language = element_at(
            lit(list(self.languages)), array_position("sums", max_gain).cast("int")
        )
        detected = when(
            num_words > 0, struct(language.alias("language"), score.alias("score"))
        )
        prediction = inline(array(detected.otherwise(unknown)))
        return joined_df.withColumn("sums", sums).select(
            "doc_id", "text_hash", prediction
        )

    def _by_lexicon(self, texts: DataFrame) -> DataFrame:
        """Sum each text's lexicon gains into `sums` and collect lexicon misses in `unlisted`."""
        lexicon = self.lexicon
        num_languages = len(self.languages)

        def score_batch(batch: pa.RecordBatch) -> dict:
            words = Words.of_letters(batch["text"])
            in_lexicon, gains = lexicon.look_up(words.vocabulary, num_languages)
            sums = np.column_stack(
                [words.sum_per_text(language_gains) for language_gains in gains]
            )
            misses = words.vocabulary.take(words.ids[~in_lexicon[words.ids]])
            return {
                **{name: batch[name] for name in ("doc_id", "text_hash")},
                "n_words": words.lengths,
                "sums": rows_as_lists(sums.astype(np.int64)),
                "unlisted": as_lists(
                    misses, words.sum_per_text(~in_lexicon).astype(np.int64)
                ),
            }

        score_ddl = "n_words long, sums array<long>, unlisted array<string>"
        scored_df = map_batches(
            texts, score_batch, f"{texts.drop('text').schema.toDDL()}, {score_ddl}"
        )
        return scored_df.withColumn("row", monotonically_increasing_id())

    def _unlisted_gains(self, scored_df: DataFrame) -> DataFrame:
        """Return `row` and `gains` for each lexicon miss that matches a known word or n-gram."""
        misses_df = scored_df.select("row", explode("unlisted").alias("string"))
        joined_df = join_salted(misses_df, self.words, ["string"], "left")
        oov_word = when(isnull("gains"), col("string")).alias("word")
        joined_df = stored(joined_df.select("row", "gains", oov_word), "unlisted-words")
        oov_df = joined_df.select("row", "word").dropna()
        backoff_df = join_salted(
            oov_df, self._backed_off(oov_df.select("word").distinct()), ["word"]
        )
        return joined_df.where(isnull("word")).unionByName(backoff_df)

    def _backed_off(self, words: DataFrame) -> DataFrame:
        """Return each `word` with the mean `gains` of its longest known n-grams, if it has any."""
        mean_gains = [
            expr
            for lang_id in range(len(self.languages))
            for expr in (
                lit(lang_id),
                floor(_total_gain(lang_id) / count("*")).cast("int"),
            )
        ]
        levels, words = [], stored(words, "unseen-words")
        for length in range(self.longest_gram, 0, -1):
            ngrams = words.withColumn("string", explode(_grams(col("word"), length)))
            lookup_df = self.grams.where(col("length") == length).select(
                "string", "gains"
            )
            matched_df = join_lookup(ngrams, lookup_df, ["string"])
            averaged_df = matched_df.groupBy("word").agg(
                create_map(mean_gains).alias("gains")
            )
            levels.append(stored(averaged_df, "word-gains"))
            words = stored(words.join(levels[-1], "word", "anti"), "unseen-words")
            if words.isEmpty():
                break
        return reduce(DataFrame.union, levels)


def train_language_identifier(
    documents: DataFrame, max_ngram_length: int = 4, lexicon_size: int = 500_000
) -> LanguageIdentifier:
    """Train a model by counting words and n-grams in the `text` of documents with a `lang` label.

    The vocabulary is not pruned. `lexicon_size` limits the words shipped with each task and does
    not affect results. Duplicate rows are counted, and empty input gives a model with no languages.
    """
    if max_ngram_length < 1:
        raise ValueError("Unseen words need n-grams of at least one character")
    labelled_df = documents.select("text", "lang").where(col("lang") != UNDETERMINED)
    with limit_arrow_batch_bytes(labelled_df.sparkSession):
        words = stored(_count_words(labelled_df), "language-words")
    ngrams = stored(_count_grams(words, max_ngram_length), "language-grams")
    totals = (
        words.unionByName(ngrams)
        .groupBy("lang", "length")
        .agg(F.sum("count"))
        .collect()
    )
    languages = tuple(sorted({lang for lang, _, _ in totals}))
    words, ngrams = (
        stored(_compute_gains(counts, languages, totals), "gains")
        for counts in (words, ngrams)
    )

    short_words = words.where(octet_length("string") <= _MAX_LISTED_BYTES)
    top_words = top_k_by_weight(short_words, "count", lexicon_size, "string")
    entries = top_words.select("string", explode("gains").alias("language", "gain"))
    return LanguageIdentifier(
        languages, max_ngram_length, words, ngrams, _Lexicon.of(entries.toArrow())
    )


def drop_unidentified(
    documents: DataFrame, model: LanguageIdentifier, min_score: float = 0.5
) -> DataFrame:
    """Keep documents that contain letters and score at least `min_score`, preserving all columns.

    A model with no languages cannot score texts, so every document containing a letter is kept.
    """
    if not model.languages:
        return documents.where(col("text").rlike(r"\p{L}"))
    is_rejected = (col("language") == UNDETERMINED) | (col("score") < min_score)
    return exclude_documents(documents, model.identify(documents).where(is_rejected))


def _total_gain(language: int) -> Column:
    """Sum one language's entries across the `gains` maps."""
    return coalesce(F.sum(try_element_at("gains", lit(language))), lit(0))


def _count_words(labelled_df: DataFrame) -> DataFrame:
    """Count words by `lang` and `string`. A `length` of 0 distinguishes words from n-grams."""

    def count_batch(batch: pa.RecordBatch) -> dict:
        words = Words.of_letters(batch["text"])
        languages = batch["lang"].dictionary_encode()
        lang_ids = np.repeat(
            languages.indices.to_numpy().astype(np.int64), words.lengths
        )
        packed_keys, counts = np.unique(lang_ids << 32 | words.ids, return_counts=True)
        return {
            "lang": languages.dictionary.take(packed_keys >> 32),
            "string": words.vocabulary.take(packed_keys & 0xFFFFFFFF),
            "count": counts,
        }

    partial_counts = map_batches(
        labelled_df, count_batch, "lang string, string string, count long"
    )
    counts = partial_counts.groupBy("lang", "string").agg(F.sum("count").alias("count"))
    return counts.withColumn("length", lit(0))


def _count_grams(words: DataFrame, max_length: int) -> DataFrame:
    """Count n-grams by `lang`, `string` and `length` from the much smaller word count table."""
    ngram_dfs = (
        words.select(
            "lang", explode(_grams(col("string"), length)), "count", lit(length)
        )
        for length in range(1, max_length + 1)
    )
    all_ngrams = reduce(DataFrame.union, ngram_dfs).toDF(*words.columns)
    return all_ngrams.groupBy("lang", "string", "length").agg(
        F.sum("count").alias("count")
    )


def _grams(word: Column, length: int) -> Column:
    """Extract character n-grams of size `length` from the word, padded with a space on each side."""
    pattern = lit(f"(?=(.{{{length}}})).")
    return regexp_extract_all(concat(lit(" "), word, lit(" ")), pattern, 1)


def _compute_gains(
    counts: DataFrame, languages: tuple[str, ...], totals: list[tuple]
) -> DataFrame:
    """Return one row per `string` and `length`, with its `count` and a map of its `gains`.

    `totals` holds the total count per language and length, so it has only a few rows per language.
    """
    max_totals = {}
    for _, length, total in totals:
        max_totals[length] = max(total, max_totals.get(length, 0))
    gain_offsets = [
        {
            "lang": lang,
            "length": length,
            "language": languages.index(lang),
            "bonus": math.log(max_totals[length] / total / _UNSEEN_FACTOR),
        }
        for lang, length, total in totals
    ]
    schema = pa.schema(
        {"lang": "string", "length": "i4", "language": "i4", "bonus": "f8"}
    )
    # Use Arrow, as a plain list would start a second pool of Python workers on every executor.
    table = pa.Table.from_pylist(gain_offsets, schema)
    offsets_df = broadcast(counts.sparkSession.createDataFrame(table))
    gain = floor((log("count") + col("bonus")) * _UNITS_PER_NAT).cast("int")
    gains = map_from_entries(collect_list(struct("language", gain))).alias("gains")
    return (
        counts.where(col("string") != " ")
        .join(offsets_df, ["lang", "length"])
        .groupBy("length", "string")
        .agg(F.sum("count").alias("count"), gains)
    )
