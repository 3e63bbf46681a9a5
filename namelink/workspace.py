"""The products that many queries share, made from a folder of input tables when they are first needed.

Reports build on links, links on features, and features on the model. A workspace stores each of these once per
session, in the scratch folder, and is abandoned for a new one as soon as an input table changes.
"""

import threading
import uuid
from collections.abc import Callable
from dataclasses import replace
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from namelink.functions.compare import NAME_FIELDS
from namelink.operators import attribution, dictionaries, names, registry_changes
from namelink.operators.features import Featurizer, attach_features, vectorize_names
from namelink.operators.linking import link
from namelink.operators.parsing import NameParser
from namelink.operators.resolution import select_best_links
from namelink.operators.segmentation import Segmenter
from namelink.operators.similarity import nearest_pairs
from namelink.operators.sizing import estimate_shuffle_partitions
from namelink.plans import linkage, term_model
from namelink.plans.resources import Resources
from namelink.session import run_concurrently
from namelink.sources import catalog, dictionary_files, storage, tables, text_files
from namelink.sources.storage import materialize


def _made_once(make: Callable) -> property:
    """A cached property for which threads wait on each other instead of each making their own."""

    @wraps(make)
    def get(owner):
        state = vars(owner)
        with state.setdefault(f"_{make.__name__}_lock", threading.Lock()):
            if make.__name__ not in state:
                state[make.__name__] = make(owner)
            return state[make.__name__]

    return property(get)


class Workspace:
    """Input tables, dictionaries and stored intermediate results for one data folder."""

    _latest: dict[str, "Workspace"] = {}

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = storage.make_folder(
            spark, storage.scratch_path(spark, "workspace")
        )
        self.model_path = f"{self.folder}/model"
        self.classifier_path = f"{self.folder}/pair_classifier"
        self.words_path = f"{self.folder}/learned_words"
        self.registry = NameSource(
            self, tables.REGISTRY, names.registry_names, linkage.vectorize_registry
        )
        self.assignees = NameSource(
            self, tables.PATENTS, names.assignee_names, linkage.vectorize_assignees
        )
        self._database = f"namelink_{uuid.uuid4().hex[:12]}"
        self._made_from = self._fingerprint()

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> "Workspace":
        """This session's workspace for a data folder in its present state."""
        known = cls._latest.get(data_dir)
        if known is None or known.spark is not spark or not known._is_current():
            known = cls._latest[data_dir] = cls(spark, data_dir)
        return known

    def _is_current(self) -> bool:
        return self._made_from == self._fingerprint() and storage.exists(
            self.spark, self.folder
        )

    def _fingerprint(self) -> tuple:
        paths = (tables.table_path(self.data_dir, name) for name in tables.SCHEMAS)
        inputs = {
            path: storage.get_size_and_mtime(self.spark, path)
            for path in paths
            if storage.exists(self.spark, path)
        }
        return storage.scratch_root(self.spark), inputs

    def table(self, name: str) -> DataFrame:
        """An input table."""
        return tables.read_table(self.spark, self.data_dir, name)

    def new_path(self, label: str) -> str:
        """An unused path, so that a result handed out earlier is never overwritten."""
        return f"{self.folder}/{label}-{uuid.uuid4().hex[:12]}"

    def n_buckets(self, name: str) -> int:
        """Into how many buckets to divide stored state that grows with an input table."""
        return estimate_shuffle_partitions(self.table(name))

    def new_table_name(self, label: str) -> str:
        """An unused name in the workspace's own database."""
        catalog.create_database(self.spark, self._database, f"{self.folder}/tables")
        return f"{self._database}.{label}_{uuid.uuid4().hex[:12]}"

    def store(self, rows: DataFrame, label: str) -> DataFrame:
        """Save rows as a catalog table and return them as stored."""
        return catalog.overwrite_table(rows, self.new_table_name(label))

    def in_catalog(self, name: str) -> str:
        """Enter an input table into the catalog where it lies, and return its name there."""
        entry = self.new_table_name(name)
        location = storage.qualify_path(
            self.spark, tables.table_path(self.data_dir, name)
        )
        self.spark.catalog.createTable(
            entry, location, "parquet", self.table(name).schema
        )
        return entry

    def export_corpus(self) -> str:
        """Write the corpus as text files and return their folder."""
        path = self.new_path("corpus")
        text_files.write_corpus(self.table(tables.CORPUS), path)
        return path

    @_made_once
    def lexicon_file(self) -> str:
        """The path of the lexicon, written as a text file."""
        path = f"{self.new_path('lexicon')}.txt"
        dictionary_files.write_lexicon(self.table(tables.LEXICON), path)
        return path

    def export_name_dictionaries(self) -> tuple[str, str]:
        """Write the gazetteer and the legal forms as JSON documents and return their paths."""
        gazetteer, suffixes = (
            f"{self.new_path(label)}.json" for label in ("gazetteer", "suffixes")
        )
        dictionary_files.write_gazetteer(self.table(tables.GAZETTEER), gazetteer)
        dictionary_files.write_suffixes(self.table(tables.SUFFIXES), suffixes)
        return gazetteer, suffixes

    @_made_once
    def dictionary_resources(self) -> Resources:
        """The files that jobs need for parsing alone."""
        lexicon, name_dictionaries = run_concurrently(
            self.spark, lambda: self.lexicon_file, self.export_name_dictionaries
        )
        return Resources(lexicon, *name_dictionaries, self.model_path)

    def resources(self) -> Resources:
        """The files that whole jobs need. They include the corpus for as long as the model is untrained."""
        if term_model.has_model(self.spark, self.model_path):
            return self.dictionary_resources
        return replace(self.dictionary_resources, corpus=self.export_corpus())

    @property
    def corpus(self) -> DataFrame:
        """The training documents, as `text`."""
        return self.table(tables.CORPUS).selectExpr("line_text AS text")

    @property
    def lexicon(self) -> DataFrame:
        """(word, freq, tag)."""
        return dictionaries.parse_lexicon(self.table(tables.LEXICON))

    @_made_once
    def segmenter(self) -> Segmenter:
        """The default segmenter for the lexicon."""
        return dictionary_files.load_segmenter(self.spark, self.lexicon_file)

    @_made_once
    def suffixes(self) -> list[str]:
        """The legal forms, in order."""
        return dictionaries.to_suffix_list(self.table(tables.SUFFIXES))

    @_made_once
    def parser(self) -> NameParser:
        """The parser for the three dictionaries."""
        places = self.table(tables.GAZETTEER)
        steps = (
            lambda: self.segmenter,
            lambda: dictionaries.to_gazetteer(places),
            lambda: self.suffixes,
        )
        return NameParser(*run_concurrently(self.spark, *steps))

    @_made_once
    def model(self) -> DataFrame:
        """The saved term model, trained on the corpus if it is missing."""
        if term_model.has_model(self.spark, self.model_path):
            return term_model.load_model(self.spark, self.model_path)
        return term_model.fit_model(self.corpus, self.segmenter, self.model_path)

    @_made_once
    def featurizer(self) -> Featurizer:
        """The parser and the model together."""
        return Featurizer(
            *run_concurrently(self.spark, lambda: self.parser, lambda: self.model)
        )

    @_made_once
    def parsed(self) -> list[DataFrame]:
        """The parsed names of the assignees and of the registry."""
        return run_concurrently(
            self.spark, lambda: self.assignees.parsed, lambda: self.registry.parsed
        )

    @_made_once
    def vectors(self) -> list[DataFrame]:
        """The vectors of the assignees and of the registry."""
        return run_concurrently(
            self.spark, lambda: self.assignees.vectors, lambda: self.registry.vectors
        )

    @_made_once
    def features(self) -> list[DataFrame]:
        """The features of the assignees and of the registry."""
        return run_concurrently(
            self.spark, lambda: self.assignees.features, lambda: self.registry.features
        )

    @_made_once
    def links(self) -> DataFrame:
        """All pairs of assignee and registry name that pass the link rule."""
        return materialize(link(*self.features), "links")

    @_made_once
    def candidates(self) -> DataFrame:
        """Each assignee's nearest registry names, with both names' fields in the structs `patent` and `industry`."""
        return attach_features(
            materialize(nearest_pairs(*self.features), "nearest"),
            *self.features,
            NAME_FIELDS,
        )

    @_made_once
    def resolved(self) -> DataFrame:
        """The best link of each linked assignee."""
        return materialize(
            select_best_links(self.links, self.registry.features), "resolved"
        )

    @_made_once
    def attribution(self) -> DataFrame:
        """Which companies each patent belongs to."""
        return materialize(
            attribution.attribute_patents(self.table(tables.PATENTS), self.resolved),
            "attribution",
        )

    @_made_once
    def history(self) -> DataFrame:
        """Every company's periods under each of its names."""
        return materialize(
            registry_changes.build_name_history(
                self.table(tables.REGISTRY), self.table(tables.CHANGES)
            ),
            "history",
        )


class NameSource:
    """The distinct names of one input table, and what is stored about them."""

    def __init__(
        self,
        workspace: Workspace,
        table: str,
        extract: Callable[[DataFrame], DataFrame],
        job: Callable,
    ):
        self._workspace = workspace
        self._table = table
        self._extract = extract
        self._job = job
        self._feature_table = None

    @property
    def names(self) -> DataFrame:
        """The names, with the registry's ids or the assignees' patent counts."""
        return self._extract(self._workspace.table(self._table))

    @_made_once
    def parsed(self) -> DataFrame:
        """The names with all parsed fields. This needs no model."""
        return materialize(self._workspace.parser.parse(self.names), "parsed")

    @_made_once
    def vectors(self) -> DataFrame:
        """The names with their vectors. This needs no gazetteer."""
        return materialize(
            vectorize_names(
                self.names.select("company_name"),
                self._workspace.segmenter,
                self._workspace.model,
            ),
            "vectors",
        )

    @_made_once
    def features(self) -> DataFrame:
        """The names with their vectors and all parsed fields."""
        return materialize(
            self._workspace.featurizer.featurize(self.names, NAME_FIELDS), "features"
        )

    def vectorize(self) -> str:
        """Run the job that stores the features in the catalog, and return the table's name."""
        workspace = self._workspace
        table = workspace.new_table_name(f"{self._table}_features")
        self._job(
            workspace.spark,
            workspace.in_catalog(self._table),
            table,
            workspace.resources(),
        )
        self._feature_table = table
        return table

    def feature_table(self) -> str:
        """The name of the catalog table of features, which is made first if it is missing."""
        if self._feature_table and self._workspace.spark.catalog.tableExists(
            self._feature_table
        ):
            return self._feature_table
        return self.vectorize()
