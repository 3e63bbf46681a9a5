"""Dictionary file readers and writers: plain text for the lexicon, JSON for the gazetteer and legal suffixes."""

import functools
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.operators.dictionaries import (
    HIERARCHY,
    MAX_PLACES,
    MAX_SUFFIXES,
    MAX_WORDS,
    TEXT_MAPS,
    parse_lexicon,
)
from namelink.operators.segmentation import Segmenter, Tokenizer
from namelink.operators.sizing import collect_bounded
from namelink.sources import storage

# A JSON document is loaded whole, so its size is checked before reading.
MAX_FILE_BYTES = 256 << 20

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
GAZETTEER_SCHEMA = ", ".join(
    [
        *(f"{name} map<string, string>" for name in TEXT_MAPS),
        f"{HIERARCHY} map<string, array<string>>",
    ]
)
SUFFIXES_SCHEMA = "suffix array<string>"


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read a UTF-8 file of `word [freq] [tag]` lines, or a folder of such files in order of name, as (word, freq, tag).

    Large files are split among tasks.
    """
    if not storage.exists(spark, path):
        raise FileNotFoundError(f"No such lexicon: {path}")
    line_no_sql = "struct(_metadata.file_name, _metadata.file_block_start, monotonically_increasing_id()) AS line_no"
    return parse_lexicon(
        spark.read.text(path).selectExpr(line_no_sql, "value AS line_text")
    )


def load_segmenter(
    spark: SparkSession, path: str, tokenizer: Tokenizer | None = None
) -> Segmenter:
    """Load a segmenter from a lexicon file, cached across jobs until the file or scratch directory changes."""
    return _build_segmenter(
        spark,
        path,
        tokenizer,
        (storage.scratch_root(spark), storage.get_size_and_mtime(spark, path)),
    )


@functools.lru_cache(maxsize=1)
def _build_segmenter(
    spark: SparkSession, path: str, tokenizer: Tokenizer | None, _state: tuple
) -> Segmenter:
    return Segmenter(read_lexicon(spark, path), tokenizer)


def read_gazetteer(spark: SparkSession, path: str) -> DataFrame:
    """Read the five maps in a gazetteer JSON file as (map_name, map_key, map_value, districts), one row per entry."""

    def build_entries_sql(name: str, value: str, districts: str) -> str:
        struct_sql = f"struct('{name}' AS map_name, e.key AS map_key, {value} AS map_value, {districts} AS districts)"
        return f"transform(map_entries(nvl({name}, map())), e -> {struct_sql})"

    entry_exprs = [
        build_entries_sql(name, "e.value", "CAST(NULL AS array<string>)")
        for name in TEXT_MAPS
    ]
    entry_exprs.append(build_entries_sql(HIERARCHY, "CAST(NULL AS string)", "e.value"))
    return _read_json_object(spark, path, GAZETTEER_SCHEMA).selectExpr(
        f"inline(concat({', '.join(entry_exprs)}))"
    )


def read_suffixes(spark: SparkSession, path: str) -> DataFrame:
    """Read the JSON document `{"suffix": [...]}` as (list_pos, suffix), with 1-based positions."""
    exploded_df = _read_json_object(spark, path, SUFFIXES_SCHEMA).select(
        F.posexplode("suffix")
    )
    return exploded_df.selectExpr("pos + 1L AS list_pos", "col AS suffix")


def write_lexicon(lines: DataFrame, path: str) -> None:
    """Write (line_no, line_text) as a lexicon file."""
    sorted_lines = (
        collect_bounded(lines, MAX_WORDS, "lexicon")
        .sort_by("line_no")["line_text"]
        .to_pylist()
    )
    text = "".join(f"{line}\n" for line in sorted_lines)
    # Readers treat a leading U+FEFF as a byte order mark (BOM), so prepend a BOM if the first word starts with U+FEFF.
    storage.write_text_file(
        lines.sparkSession,
        path,
        BYTE_ORDER_MARK * text.startswith(BYTE_ORDER_MARK) + text,
    )


def overwrite_lexicon(words: DataFrame, path: str) -> None:
    """Overwrite a folder with distinct (word, freq, tag) as lexicon files. Every word needs a frequency."""
    # A leading space, which readers strip, prevents a word's initial U+FEFF from being parsed as the file's BOM.
    padding = F.when(F.col("word").startswith(BYTE_ORDER_MARK), "")
    words.select(F.concat_ws(" ", padding, "word", "freq", "tag")).write.mode(
        "overwrite"
    ).text(path)


def write_gazetteer(gazetteer: DataFrame, path: str) -> None:
    """Write (map_name, map_key, map_value, districts) as a JSON document. Unknown maps are skipped."""
    document = {name: {} for name in (*TEXT_MAPS, HIERARCHY)}
    for row in collect_bounded(
        gazetteer.filter(F.col("map_name").isin(*document)), MAX_PLACES, "gazetteer"
    ).to_pylist():
        document[row["map_name"]][row["map_key"]] = row[
            "districts" if row["map_name"] == HIERARCHY else "map_value"
        ]
    _write_json(gazetteer.sparkSession, path, document)


def write_suffixes(suffixes: DataFrame, path: str) -> None:
    """Write (list_pos, suffix) as a JSON document."""
    sorted_suffixes = collect_bounded(
        suffixes, MAX_SUFFIXES, "list of legal forms"
    ).sort_by("list_pos")
    _write_json(
        suffixes.sparkSession, path, {"suffix": sorted_suffixes["suffix"].to_pylist()}
    )


def _read_json_object(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if storage.get_size_and_mtime(spark, path)[0] > MAX_FILE_BYTES:
        raise ValueError(f"The dictionary {path} is larger than {MAX_FILE_BYTES} bytes")
    df = spark.read.json(path, schema, multiLine=True, mode="FAILFAST")
    has_content = " OR ".join(f"{column} IS NOT NULL" for column in df.columns)
    if [row[0] for row in df.selectExpr(has_content).take(2)] != [True]:
        raise ValueError(
            f"{path} must hold one JSON object with {', '.join(df.columns)}"
        )
    return df


def _write_json(spark: SparkSession, path: str, document: dict) -> None:
    storage.write_text_file(
        spark, path, json.dumps(document, ensure_ascii=False, indent=1, sort_keys=True)
    )
