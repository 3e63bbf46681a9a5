"""Discover out-of-vocabulary (OOV) words. Both methods count distinct tokens, so a frequent name counts only once."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.functions.text import HAN, character_ngrams, split_characters
from namelink.operators.numbering import ROW_KEY, apply_with_row_key
from namelink.operators.segmentation import (
    Segmenter,
    WordIndex,
    with_max_weight_segmentation,
)
from namelink.operators.sieve import sparse_join
from namelink.operators.sizing import repartition_if_small
from namelink.operators.skew import lookup_join
from namelink.sources.state import StateFolder
from namelink.sources.storage import materialize

MIN_TOKENS = 3

# A trade word must be a suffix of at least 1 / MAX_RARITY of the OOV tokens.
MAX_RARITY = 5000

MAX_WORD_LENGTH = 5

_PIECES_SCHEMA = "piece string, count bigint"


def find_oov_tokens(df: DataFrame, text: Column, segmenter: Segmenter) -> DataFrame:
    """Return each distinct `token` in the text that consists of Han characters and is not in the lexicon."""
    return _select_oov_tokens(
        segmenter.with_lexicon_tokens(
            df.select(text.alias("text")), F.col("text"), "text"
        ),
        "text",
    )


def find_frequent_suffixes(tokens: DataFrame) -> DataFrame:
    """Return (word, n_tokens) for frequent suffixes of two to four characters that follow a brand in OOV tokens.

    A suffix that only occurs within a single longer suffix is dropped in favour of the longer one.
    """
    tokens = materialize(tokens, "tokens")
    suffixes = (
        tokens.selectExpr("token", "explode(array(2, 3, 4)) AS n")
        .filter("length(token) >= n + 2")
        .groupBy(F.right("token", "n").alias("word"))
        .agg(F.count("*").alias("n_tokens"))
        .filter(
            F.col("n_tokens") >= max(MIN_TOKENS, math.ceil(tokens.count() / MAX_RARITY))
        )
    )
    return suffixes.join(
        suffixes.selectExpr("substr(word, 2) AS word", "n_tokens"),
        ["word", "n_tokens"],
        "left_anti",
    )


def learn_words(corpus: DataFrame, segmenter: Segmenter, path: str) -> None:
    """Learn subword counts from the OOV tokens in the corpus `text`, and overwrite the vocabulary saved at `path`.

    Uses a minimum description length criterion: an n-gram becomes a word if it exceeds the frequency expected from its
    parts by enough to offset the cost of encoding it once. Coincidental n-grams in brands fail this test, so brands
    stay intact while OOV locations and trade words are split off.
    """
    tokens = find_oov_tokens(corpus, F.col("text"), segmenter)
    ngrams = F.concat(
        *(character_ngrams("token", length) for length in range(1, MAX_WORD_LENGTH + 1))
    )
    counts = (
        repartition_if_small(tokens)
        .select(F.explode(ngrams).alias("piece"))
        .groupBy("piece")
        .count()
    )
    counts = materialize(
        counts.filter(f"count >= {MIN_TOKENS} OR length(piece) = 1"), "grams"
    )
    alphabet = counts.filter("length(piece) = 1")
    alphabet_size, n_characters = alphabet.selectExpr(
        "count(*)", "nvl(sum(count), 1)"
    ).first()

    words = counts.filter("length(piece) > 1")
    part_exprs = {
        "first": "left(piece, 1)",
        "after_first": "substr(piece, 2)",
        "last": "right(piece, 1)",
        "before_last": "left(piece, length(piece) - 1)",
    }
    for name, part_expr in part_exprs.items():
        words = lookup_join(
            words.withColumn("part", F.expr(part_expr)),
            counts.toDF("part", f"n_{name}"),
            "part",
        )
    expected_count = f"greatest(1D * n_first * n_after_first, 1D * n_last * n_before_last) / {n_characters}"
    words = words.filter(
        f"count * ln(count / ({expected_count})) > length(piece) * ln({alphabet_size + 1})"
    )

    folder = StateFolder(corpus.sparkSession, path)
    pieces = folder.write(alphabet.union(words.select("piece", "count")))
    total_count = (
        folder.read(_PIECES_SCHEMA, pieces).selectExpr("nvl(sum(count), 1)").first()[0]
    )
    folder.commit({"pieces": pieces, "total": total_count})


def has_learned_words(spark: SparkSession, path: str) -> bool:
    """Check whether a complete vocabulary is saved at `path`."""
    return StateFolder(spark, path).manifest() is not None


class LearnedSegmenter(Segmenter):
    """A segmenter whose `with_tokens` also splits OOV runs of Han characters into their most probable subwords.

    Each distinct OOV token is segmented once. Parsing uses only the lexicon: subwords are untagged, like their source
    token, so all parsed fields are the same under either segmentation.
    """

    def __init__(self, spark: SparkSession, base: Segmenter, path: str):
        vars(self).update(vars(base))
        folder = StateFolder(spark, path)
        manifest = folder.require_manifest("learned vocabulary")
        self._gains = WordIndex(
            _gains(folder.read(_PIECES_SCHEMA, manifest["pieces"]), manifest["total"])
        )
        # Path for the term model trained on this exact segmentation.
        self.model_path = f"{folder.path}/model-of-{manifest['pieces']}"

    def with_tokens(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        return apply_with_row_key(
            df,
            lambda keyed_df: self._cut_further(
                self.with_lexicon_tokens(keyed_df, text, output_col), output_col
            ),
        )

    def _cut_further(self, keyed_df: DataFrame, output_col: str) -> DataFrame:
        """Split OOV tokens into subwords. The lookup carries only row id and token; only affected rows are shuffled."""
        segmented_df = materialize(keyed_df, "words")
        row_id_col = ROW_KEY[0]
        splits = with_max_weight_segmentation(
            _select_oov_tokens(segmented_df, output_col), F.col("token"), self._gains
        ).filter("size(words) > 1")
        pieces_expr = (
            "transform(words, word -> struct(word, string(NULL) AS tag)) AS pieces"
        )
        splits = materialize(splits.selectExpr("token", pieces_expr), "cuts")
        tokens = segmented_df.selectExpr(
            row_id_col, f"explode(array_distinct({output_col}.word)) AS token"
        )
        replacement_map = F.map_from_entries(
            F.collect_list(F.struct("token", "pieces"))
        ).alias("_pieces")
        replacements = materialize(
            sparse_join(tokens, splits, "token")
            .groupBy(row_id_col)
            .agg(replacement_map),
            "patches",
        )
        expanded_tokens = F.transform(
            output_col,
            lambda token: F.nvl(
                F.try_element_at("_pieces", token["word"]), F.array(token)
            ),
        )
        return (
            sparse_join(segmented_df, replacements, row_id_col, "left")
            .withColumn(output_col, F.flatten(expanded_tokens))
            .select(*segmented_df.columns)
        )


def _gains(pieces: DataFrame, total_count: int) -> DataFrame:
    """Return (word, value), where `value` is a learned word's log-probability gain over its individual characters.

    Scores are summed as decimals so that summation order cannot affect ties between segmentations.
    """
    log_probs = pieces.selectExpr(
        "piece", f"CAST(ln(count / {total_count}) AS decimal(18, 9)) AS score"
    )
    characters = log_probs.filter("length(piece) > 1").withColumn(
        "letter", F.explode(split_characters("piece"))
    )
    return (
        lookup_join(
            characters,
            log_probs.filter("length(piece) = 1").toDF("letter", "letter_score"),
            "letter",
        )
        .groupBy(F.col("piece").alias("word"))
        .agg(F.expr("double(max(score) - sum(letter_score)) AS value"))
    )


def _select_oov_tokens(segmented_df: DataFrame, tokens_col: str) -> DataFrame:
    oov_df = segmented_df.select(F.inline(tokens_col)).filter(
        F.col("tag").isNull() & F.col("word").rlike(rf"\A{HAN}++\z")
    )
    return oov_df.selectExpr("word AS token").distinct()
