"""Input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

REGISTRY = "industry_company_info"
PATENTS = "patent_base_info"
CHANGES = "registry_changes"
CORPUS = "corpus_lines"
NAME_FILES = "name_file_lines"
REVIEWS = "reviewed_pairs"
TAGGED_NAMES = "tagged_names"
LEXICON = "lexicon_lines"
GAZETTEER = "gazetteer"
SUFFIXES = "legal_suffixes"

SCHEMAS = {
    REGISTRY: "company_id bigint, company_name string, industry_code string, registered_on date, business_scope string",
    PATENTS: (
        "patent_id bigint, chr_assigneetype string, chr_assignee string, patent_title string, tech_class string, "
        "published_at timestamp_ntz, loaded_at timestamp_ntz"
    ),
    CHANGES: (
        "change_id bigint, company_id bigint, change_type string, company_name string, successor_id bigint, "
        "changed_at timestamp_ntz, loaded_at timestamp_ntz"
    ),
    CORPUS: "line_id bigint, line_text string",
    NAME_FILES: "line_id bigint, list_name string, file_name string, line_no int, line_text string",
    REVIEWS: (
        "review_id bigint, patent_company string, industry_company string, is_same boolean, reviewer_id bigint, "
        "reviewed_at timestamp_ntz"
    ),
    TAGGED_NAMES: "name_id bigint, company_name string, spans array<struct<word: string, word_role: string>>",
    LEXICON: "line_no bigint, line_text string",
    GAZETTEER: "map_name string, map_key string, map_value string, districts array<string>",
    SUFFIXES: "list_pos bigint, suffix string",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of an input table under `data_dir`."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def require_columns(df: DataFrame, schema_ddl: str, source: str) -> DataFrame:
    """Validate that `df` has the columns and types in `schema_ddl`, and return it unchanged."""
    actual_types = dict(df.dtypes)
    errors = [
        f"column {field.name} must be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in StructType.fromDDL(schema_ddl)
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise ValueError(f"Cannot use the {source}: {'; '.join(errors)}")
    return df
