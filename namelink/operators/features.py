"""Extract the features used by all matching: a term vector and parsed fields for each distinct name."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.functions.compare import COMPOSITION_FIELDS
from namelink.functions.text import normalize_name
from namelink.operators.numbering import apply_with_row_key
from namelink.operators.parsing import NameParser
from namelink.operators.segmentation import Segmenter
from namelink.operators.skew import lookup_join
from namelink.operators.tfidf import with_vector
from namelink.session import run_concurrently
from namelink.sources.storage import materialize

FEATURE_SCHEMA = (
    "company_name string, vector array<struct<term: string, weight: double>>, "
    "province string, city string, district string, core string"
)

# Features built with a term model also include each term's id.
NUMBERED_FEATURE_SCHEMA = FEATURE_SCHEMA.replace(
    "weight: double", "weight: double, term_id: bigint"
)


def vectorize_names(
    names: DataFrame, segmenter: Segmenter, model: DataFrame
) -> DataFrame:
    """Add a `vector` for each distinct `company_name`, computed from the normalized name."""
    return with_vector(names, normalize_name("company_name"), segmenter, model)


@dataclass(frozen=True)
class Featurizer:
    """The dictionaries and the term model (term, df, idf) that both sides of a match must share."""

    parser: NameParser
    model: DataFrame

    def featurize(
        self, names: DataFrame, fields: Sequence[str] = COMPOSITION_FIELDS
    ) -> DataFrame:
        """For each distinct `company_name`, add the normalized name's vector and the raw name's parsed `fields`."""

        def add_features(keyed_names: DataFrame) -> DataFrame:
            return self.parser.parse(
                vectorize_names(keyed_names, self.parser.segmenter, self.model), fields
            )

        return apply_with_row_key(names, add_features)

    def store(self, *name_tables: DataFrame) -> list[DataFrame]:
        """Featurize several name tables concurrently, materializing each to a scratch table."""

        def build_features(names: DataFrame) -> DataFrame:
            return materialize(self.featurize(names), "features")

        return run_concurrently(
            name_tables[0].sparkSession,
            *(partial(build_features, names) for names in name_tables),
        )


def explode_feature_terms(features: DataFrame) -> DataFrame:
    """Explode features to one row per name and term. An empty vector yields the term '' with weight 0."""
    entries = features.select(
        "company_name", F.inline_outer("vector"), *COMPOSITION_FIELDS
    )
    return entries.drop("term_id").fillna({"term": "", "weight": 0.0})


def distinct_pair_names(pairs: DataFrame) -> DataFrame:
    """Return the distinct non-null names on either side of (patent_company, industry_company), as `company_name`."""
    names = pairs.select(
        F.explode(F.array("patent_company", "industry_company")).alias("company_name")
    )
    return names.filter("company_name IS NOT NULL").distinct()


def attach_features(
    pairs: DataFrame, assignees: DataFrame, registry: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join each side's feature `columns` to the pairs as `patent` and `industry` structs, null for a null name."""
    for side, features in (("patent", assignees), ("industry", registry)):
        side_features = features.select(
            F.col("company_name").alias(f"{side}_company"),
            F.struct(*columns).alias(side),
        )
        pairs = lookup_join(pairs, side_features, f"{side}_company", "left").select(
            *pairs.columns, side
        )
    return pairs
