"""Word segmentation that runs entirely in the JVM and uses the same algorithm for a lexicon of any size.

The lexicon is a table. Each character of a text is joined to the lengths of the words that start with it, and the
substring of each such length is joined to the words themselves. Matches are aggregated per text into a lattice, from
which the words are selected. The cost is linear in the text length and independent of the lexicon size.
"""

import math
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namelink.functions import segment
from namelink.functions.text import extract_index_terms
from namelink.operators.numbering import (
    ROW_KEY,
    repartition_by_bucket,
    apply_with_row_key,
)
from namelink.operators.sieve import BloomFilter
from namelink.operators.sizing import (
    select_with_pushdown_barrier,
    fits_broadcast,
    estimate_partitions_by_size,
)
from namelink.operators.skew import lookup_join
from namelink.sources.storage import materialize, materialize_all

Tokenizer = Callable[[Column], Column]
"""Converts a text column to an array of words. Accepts any expression or pandas UDF with this signature."""

# If the lexicon is too large to broadcast, up to this many words of bounded length are still broadcast: those looked
# up most often in a sample of the texts.
COMMON_WORDS = 200_000
_COMMON_WORD_BYTES = 64
_SAMPLE_BYTES = 16 << 20


class WordIndex:
    """A materialized index of distinct, non-empty words (word, value) to match in texts. Values must not be null.

    An index within the broadcast limit is joined without shuffling the texts. For a larger index, only common words
    are broadcast. Other substrings go through a shuffle join, and only if they pass a Bloom filter of the words.
    """

    def __init__(self, words: DataFrame):
        word_lengths = words.selectExpr(
            "substring(word, 1, 1) AS _opening", "octet_length(word) AS _size"
        ).distinct()
        self.words, self._openings = materialize_all(
            [words.select("word", "value"), word_lengths], "lexicon"
        )

    def search(self, df: DataFrame, text: Column, /, **output_exprs: str) -> DataFrame:
        """Add columns from `output_exprs`: SQL over the text's bytes `_source` and its word lattice `_found`."""

        def build_probes(texts: DataFrame) -> DataFrame:
            characters = (
                texts.selectExpr(
                    "*", "explode(sequence(0, nvl(length(_source), 0))) AS _start"
                )
                .where(
                    "_start = 0 OR substring(_source, _start, 1) NOT BETWEEN X'80' AND X'BF'"
                )
                .selectExpr(
                    "*",
                    "if(_start = 0, NULL, left(string(substring(_source, _start, 4)), 1)) AS _opening",
                )
            )
            # Safe to broadcast: at most one row per first character and word length, regardless of lexicon size.
            return characters.join(
                F.broadcast(self._openings), "_opening", "left"
            ).where("_start = 0 OR _size > 0")

        in_alnum_run = (
            r"string(substring(_source, _start - 1, 2)) RLIKE r'\A[A-Za-z0-9]{2}'"
        )
        fields = {
            "stop": "_start + _size",
            "glued": f"_start > 1 AND octet_length(_opening) = 1 AND {in_alnum_run}",
        }
        substring_sql = "string(substring(_source, _start, _size))"
        word_sql = f"if(_start + _size - 1 <= length(_source), {substring_sql}, NULL)"
        return self._gather(
            df, text.cast("binary"), build_probes, word_sql, fields, output_exprs
        )

    def look_up(
        self, df: DataFrame, words: Column, /, **output_exprs: str
    ) -> DataFrame:
        """Add columns from `output_exprs`: SQL over the word array `_source` and `_found`, a (start, value) per word."""

        def build_probes(word_arrays: DataFrame) -> DataFrame:
            return word_arrays.selectExpr(
                "*", "explode(sequence(0, greatest(size(_source), 0))) AS _start"
            )

        return self._gather(
            df,
            words,
            build_probes,
            "get(_source, _start - 1)",
            {},
            output_exprs,
            keep_unknown=True,
        )

    @cached_property
    def _sieve(self) -> BloomFilter:
        return BloomFilter(self.words, "word")

    def _gather(
        self,
        df: DataFrame,
        source: Column,
        build_probes: Callable[[DataFrame], DataFrame],
        word_sql: str,
        fields: dict[str, str],
        output_exprs: dict[str, str],
        keep_unknown: bool = False,
    ) -> DataFrame:
        """Look up `word_sql` for each probe and aggregate per input row. Only the `_start` 0 probe carries the row."""
        match_condition = "true" if keep_unknown else "value IS NOT NULL"

        def build_lookups(texts: DataFrame, *passthrough: str) -> DataFrame:
            field_exprs = (f"{value} AS {name}" for name, value in fields.items())
            return build_probes(texts).selectExpr(
                *ROW_KEY,
                *passthrough,
                f"{word_sql} AS word",
                "_start AS start",
                *field_exprs,
            )

        def get_candidates(texts: DataFrame) -> DataFrame:
            lookups = build_lookups(texts).where("start > 0")
            if keep_unknown:
                return lookups
            return self._sieve.sift(
                select_with_pushdown_barrier(
                    lookups, lookups.drop("word").columns, word=F.col("word")
                )
            )

        def look_up_with_shuffle(source_df: DataFrame, row_sql: str) -> DataFrame:
            # Materialize the row keys before the shuffle so that a retried task cannot reassign them.
            texts = materialize(source_df, "texts")
            common = self._common_words(
                get_candidates(
                    texts.sample(
                        1 / estimate_partitions_by_size(_SAMPLE_BYTES, texts), seed=0
                    )
                )
            )
            remaining = (
                get_candidates(texts)
                .join(common, "word", "left_anti")
                .join(self.words.hint("merge"), "word", "left")
            )
            match_struct = F.struct("start", *fields, "value")
            rare = remaining.where(match_condition).select(
                *ROW_KEY, match_struct.alias("_rare")
            )
            # A rare-word result has no text, so it passes through as a single probe that matches nothing.
            return (
                build_lookups(
                    repartition_by_bucket(
                        texts.unionByName(rare, allowMissingColumns=True), texts
                    ),
                    row_sql,
                    "_rare",
                )
                .join(common, "word", "left")
                .where(f"start = 0 OR (_common AND {match_condition})")
                .select(
                    *ROW_KEY,
                    F.expr("if(_rare IS NULL, row, NULL) AS row"),
                    F.coalesce("_rare", match_struct).alias("a"),
                )
                .select(*ROW_KEY, "row", "a.*")
            )

        def add_output_columns(keyed_df: DataFrame) -> DataFrame:
            source_df = keyed_df.withColumn("_source", source).drop(*output_exprs)
            input_columns = [
                _quote_identifier(name)
                for name in source_df.columns
                if name not in (*ROW_KEY, "_source")
            ]
            row_sql = f"if(_start = 0, struct({', '.join([*input_columns, '_source'])}), NULL) AS row"
            if fits_broadcast(self.words):
                joined = build_lookups(source_df, row_sql).join(
                    F.broadcast(self.words), "word", "left"
                )
                matches = joined.where(f"start = 0 OR {match_condition}")
            else:
                matches = look_up_with_shuffle(source_df, row_sql)
            entry_sql = (
                f"if(start = 0, NULL, struct({', '.join(['start', *fields, 'value'])}))"
            )
            # Avoid the `first` aggregate, which would copy the row once per matched word.
            aggregated = (
                matches.groupBy(*ROW_KEY)
                .agg(
                    F.expr("collect_list(row)[0] AS row"),
                    F.expr(f"collect_list({entry_sql}) AS _found"),
                )
                .selectExpr(*ROW_KEY, "row.*", "_found")
            )
            return select_with_pushdown_barrier(
                aggregated,
                [*input_columns, *ROW_KEY],
                **{name: F.expr(sql) for name, sql in output_exprs.items()},
            )

        return apply_with_row_key(df, add_output_columns)

    def _common_words(self, sample: DataFrame) -> DataFrame:
        """Broadcast (word, value, _common) for the sample's most frequent lookups. Unknown words have a null value."""
        counts = (
            sample.where(F.octet_length("word") <= _COMMON_WORD_BYTES)
            .groupBy("word")
            .count()
            .where("count > 1")
        )
        frequent = materialize(
            counts.orderBy(F.desc("count"), "word").limit(COMMON_WORDS).select("word"),
            "lexicon",
        )
        known = self.words.join(F.broadcast(frequent), "word", "left_semi")
        return F.broadcast(
            materialize(
                frequent.join(known, "word", "left").withColumn("_common", F.lit(True)),
                "lexicon",
            )
        )


class Segmenter:
    """Segments text into words and tags them from the lexicon. A null text yields null.

    The default tokenizer uses forward maximum matching: from left to right, it takes the longest lexicon word, falling
    back to a run of ASCII letters and digits or to one character. Adjacent Han characters that start no word are
    merged, so an unknown brand becomes one word. Concatenating the words reproduces the text.
    """

    def __init__(self, lexicon: DataFrame, tokenizer: Tokenizer | None = None):
        """`lexicon` has one row (word, tag) per word. `tokenizer` overrides the default tokenizer."""
        self._lexicon = WordIndex(lexicon.selectExpr("word", "nvl(tag, '') AS value"))
        self._tokenizer = tokenizer

    def with_lexicon_tokens(
        self, df: DataFrame, text: Column, output_col: str
    ) -> DataFrame:
        """Add a text's array of (word, tag). The tag is '' for untagged words and null for words not in the lexicon."""
        cast_tokens = "CAST({} AS array<struct<word: string, tag: string>>)".format
        if self._tokenizer:
            tagged_sql = "zip_with(_source, sort_array(_found), (word, entry) -> struct(word, entry.value))"
            return self._lexicon.look_up(
                df, self._tokenizer(text), **{output_col: cast_tokens(tagged_sql)}
            )
        max_match_sql = segment.tokens(
            "_source",
            segment.forward_maximum_match("_found"),
            segment.TOKEN_RUN_PATTERN,
        )
        return self._lexicon.search(
            df, text, **{output_col: cast_tokens(max_match_sql)}
        )

    def with_tokens(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        """Like `with_lexicon_tokens`, but subclasses may further segment out-of-vocabulary text."""
        return self.with_lexicon_tokens(df, text, output_col)

    def with_words(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        """Add the words of a text."""
        return self.with_tokens(df, text, output_col).withColumn(
            output_col, F.col(f"{output_col}.word")
        )

    def with_terms(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        """Add the index terms of a text, preserving order and duplicates."""
        return self.with_tokens(df, text, output_col).withColumn(
            output_col, extract_index_terms(f"{output_col}.word")
        )

    def with_tag(self, df: DataFrame, word_col: str, output_col: str) -> DataFrame:
        """Add the tag for a column of single words, or '' if the word is untagged or not in the lexicon."""
        tagged = lookup_join(
            df, self._lexicon.words.toDF(word_col, output_col), word_col, "left"
        )
        return tagged.select(
            *df.columns, F.nvl(output_col, F.lit("")).alias(output_col)
        )


def with_max_weight_segmentation(
    df: DataFrame, text: Column, word_weights: WordIndex
) -> DataFrame:
    """Add the `words` of the segmentation with the highest total weight, and that total as `gain`.

    Text not covered by a selected word is split into single characters, except that adjacent Han characters are merged.
    """
    segmented = word_weights.search(
        df,
        text,
        words=segment.tokens(
            "_source", segment.find_max_weight_path("_found"), segment.HAN_RUN_PATTERN
        ),
    )
    gain = F.expr(
        "aggregate(words.value, 0D, (total, value) -> total + nvl(value, 0D))"
    )
    return segmented.withColumns({"words": F.col("words.word"), "gain": gain})


def with_most_probable_segmentation(
    df: DataFrame, text: Column, lexicon: DataFrame
) -> DataFrame:
    """Add the `words` and `log_prob` of the most probable segmentation under the unigram model (word, freq).

    A token is either a word, whose probability is its relative frequency, or a single character, which is given a
    frequency of 1. A null frequency defaults to 1, and a frequency of 0 disables the word.
    """
    enabled = lexicon.selectExpr("word", "double(nvl(freq, 1)) AS freq").where(
        "freq != 0"
    )
    log_total = math.log(enabled.selectExpr("greatest(sum(freq), 1)").first()[0])
    # A word's log-probability gain over splitting it into single characters of frequency 1.
    gains = WordIndex(
        enabled.select(
            "word", (F.log("freq") + (F.length("word") - 1) * log_total).alias("value")
        )
    )
    log_prob = F.col("gain") - F.length(F.array_join("words", "")) * log_total
    return (
        with_max_weight_segmentation(df, text, gains)
        .withColumn("log_prob", log_prob)
        .drop("gain")
    )


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
