"""Predict a company's sector from its name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.functions.compare import LOCATION_FIELDS
from namelink.functions.text import normalize_name
from namelink.learning import clue_classifier
from namelink.learning.judgements import is_held_out
from namelink.operators.segmentation import Segmenter


def build_sector_examples(registry: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Return (company_id, industry_code, held_out, clues) for each company with a non-empty normalised name.

    Location tokens do not predict the sector and are excluded. Untagged words contribute only their suffix, since that
    is where an out-of-vocabulary trade word follows the brand. The empty string is always included as a feature, so
    `clues` is never empty.
    """
    token_feature = "if(nvl(tag, '') = '', right(word, 2), word)"
    features = f"zip_with(tokens.word, tokens.tag, (word, tag) -> if(tag RLIKE '{'|'.join(LOCATION_FIELDS)}', '', {token_feature}))"
    companies = registry.select(
        "company_id", "industry_code", is_held_out(F.col("company_id")), "company_name"
    )
    return (
        segmenter.with_tokens(companies, normalize_name("company_name"), "tokens")
        .filter("size(tokens) > 0")
        .withColumn("clues", F.expr(f"array_union(array(''), {features})"))
        .drop("company_name", "tokens")
    )


def train_sector_model(examples: DataFrame, path: str) -> None:
    """Train on examples that have an industry code and are not held out, and overwrite the model saved at `path`."""
    train_df = examples.filter("NOT held_out AND industry_code IS NOT NULL")
    clue_classifier.train_classifier(train_df, "industry_code", path)


def predict_sectors(examples: DataFrame, path: str) -> DataFrame:
    """Add a `predicted_code` column using the saved model."""
    return clue_classifier.classify(examples, path, "predicted_code")
