"""Shared job resources: the dictionaries and the TF-IDF model."""

import functools
from dataclasses import dataclass

from pyspark.sql import SparkSession

from namelink.learning.words import LearnedSegmenter, has_learned_words, learn_words
from namelink.operators.dictionaries import to_gazetteer, to_suffix_list
from namelink.operators.features import Featurizer
from namelink.operators.parsing import NameParser
from namelink.operators.segmentation import Tokenizer
from namelink.plans.term_model import fit_model, has_model, load_model
from namelink.session import run_concurrently
from namelink.sources.dictionary_files import (
    load_segmenter,
    read_gazetteer,
    read_suffixes,
)
from namelink.sources.storage import scratch_root, get_size_and_mtime
from namelink.sources.text_files import read_corpus


@dataclass(frozen=True)
class Resources:
    """Paths to the dictionaries, the model, and the corpus used to train the model if it is missing.

    `tokenizer` overrides the default tokenizer and must match the one used to train the model. If `learned_words` is
    set, out-of-lexicon text is segmented with the vocabulary saved in that folder, and the corresponding TF-IDF
    model is stored there too, instead of at `model`.
    """

    lexicon: str
    gazetteer: str
    suffixes: str
    model: str
    corpus: str | None = None
    tokenizer: Tokenizer | None = None
    learned_words: str | None = None

    @classmethod
    def in_folder(cls, folder: str) -> "Resources":
        """Build resource paths using the default layout under `folder`."""
        names = ("lexicon.txt", "gazetteer.json", "suffixes.json", "model", "corpus")
        return cls(*(f"{folder.rstrip('/')}/{name}" for name in names))

    def load(self, spark: SparkSession) -> Featurizer:
        """Load the dictionaries and models, first training and saving any missing model if a corpus is set."""
        parser = self.load_parser(spark)
        model_path = self.model
        if self.learned_words:
            if self.corpus and not has_learned_words(spark, self.learned_words):
                learn_words(
                    read_corpus(spark, self.corpus),
                    parser.segmenter,
                    self.learned_words,
                )
            segmenter = LearnedSegmenter(spark, parser.segmenter, self.learned_words)
            parser = NameParser(segmenter, parser.gazetteer, parser.suffixes)
            model_path = segmenter.model_path
        if self.corpus and not has_model(spark, model_path):
            return Featurizer(
                parser,
                fit_model(
                    read_corpus(spark, self.corpus), parser.segmenter, model_path
                ),
            )
        return Featurizer(parser, load_model(spark, model_path))

    def load_parser(self, spark: SparkSession) -> NameParser:
        """Load a parser from the dictionaries. It is cached across jobs until a file or the scratch folder changes."""
        paths = self.lexicon, self.gazetteer, self.suffixes
        cache_key = scratch_root(spark), *(
            get_size_and_mtime(spark, path) for path in paths
        )
        return _build_parser(spark, *paths, self.tokenizer, cache_key)


@functools.lru_cache(maxsize=1)
def _build_parser(
    spark: SparkSession,
    lexicon: str,
    gazetteer: str,
    suffixes: str,
    tokenizer: Tokenizer | None,
    _state: tuple,
) -> NameParser:
    return NameParser(
        *run_concurrently(
            spark,
            lambda: load_segmenter(spark, lexicon, tokenizer),
            lambda: to_gazetteer(read_gazetteer(spark, gazetteer)),
            lambda: to_suffix_list(read_suffixes(spark, suffixes)),
        )
    )
