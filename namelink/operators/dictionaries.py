"""Parse the three dictionaries: the word lexicon, the gazetteer of places and the list of legal forms.

All are parsed with Spark. The lexicon remains a DataFrame. Places and legal forms do not grow with the data, so they
are collected to the driver, subject to a size limit.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namelink.functions.compare import LOCATION_FIELDS
from namelink.functions.text import drop_suffix, strip_white_space
from namelink.operators.sizing import collect_bounded

CITY_PROVINCES = "city_province_map"
TEXT_MAPS = (*LOCATION_FIELDS, CITY_PROVINCES)
HIERARCHY = "province_city_district"

MAX_WORDS = 5_000_000
MAX_PLACES = 200_000
MAX_SUFFIXES = 10_000


@dataclass(frozen=True)
class Gazetteer:
    """Location lookups: alias to full name for each level, city to province, and district to its sorted parents."""

    full_names: Mapping[str, Mapping[str, str]]
    city_provinces: Mapping[str, str]
    district_parents: Mapping[str, Sequence[tuple[str, str]]]


def parse_lexicon(lines: DataFrame) -> DataFrame:
    """Turn (line_no, line_text) of the form `word [freq] [tag]` into (word, freq, tag).

    For a word that is listed again, the last line that gives a value wins.
    """
    return (
        lines.select("line_no", strip_white_space("line_text").alias("entry"))
        .filter("entry != ''")
        .withColumn("tag", F.regexp_extract("entry", r" [a-z]+\z", 0))
        .withColumn("entry", drop_suffix("entry", "tag"))
        .withColumn("freq", F.regexp_extract("entry", r" [0-9]+\z", 0))
        .withColumn("word", drop_suffix("entry", "freq"))
        .selectExpr(
            "line_no",
            "word",
            "try_cast(freq AS bigint) AS freq",
            "nullif(ltrim(tag), '') AS tag",
        )
        .groupBy("word")
        .agg(
            *(
                F.expr(f"max_by({column}, nvl2({column}, line_no, NULL)) AS {column}")
                for column in ("freq", "tag")
            )
        )
    )


def flatten_gazetteer(gazetteer: DataFrame) -> DataFrame:
    """Flatten the five maps to one (map_name, map_key, entry_pos, entry_value) row per non-empty value or element."""
    return (
        gazetteer.filter(F.col("map_name").isin(*TEXT_MAPS, HIERARCHY))
        .selectExpr(
            "map_name",
            "map_key",
            f"posexplode(if(map_name = '{HIERARCHY}', districts, array(map_value)))",
        )
        .selectExpr("map_name", "map_key", "pos + 1 AS entry_pos", "col AS entry_value")
        .filter("entry_value != ''")
    )


def to_suffix_entries(suffixes: DataFrame) -> DataFrame:
    """Return the non-empty legal forms in the output schema of `flatten_gazetteer`."""
    return suffixes.filter("suffix != ''").selectExpr(
        "'suffix' AS map_name",
        "'' AS map_key",
        "int(list_pos) AS entry_pos",
        "suffix AS entry_value",
    )


def build_district_index(gazetteer: DataFrame) -> DataFrame:
    """Return (district, province, city, n_parents), mapping each district name to every city that has it."""
    n_parents = F.count("*").over(Window.partitionBy("district"))
    return (
        _explode_district_parents(gazetteer)
        .repartition("district")
        .distinct()
        .withColumn("n_parents", n_parents)
    )


def _explode_district_parents(gazetteer: DataFrame) -> DataFrame:
    return (
        gazetteer.filter(
            (F.col("map_name") == HIERARCHY)
            & F.col("map_key").rlike(r"\A[^_]+_[^_]+\z")
        )
        .selectExpr(
            "explode(districts) AS district",
            "substring_index(map_key, '_', 1) AS province",
            "substring_index(map_key, '_', -1) AS city",
        )
        .filter("district != ''")
    )


def to_gazetteer(gazetteer: DataFrame) -> Gazetteer:
    """Collect (map_name, map_key, map_value, districts) rows into a `Gazetteer` for use in a parser."""
    text_entries = gazetteer.filter(
        F.col("map_name").isin(*TEXT_MAPS) & (F.col("map_value") != "")
    )
    entries = text_entries.selectExpr(
        "map_name", "map_key", "array(map_value) AS places"
    ).union(
        _explode_district_parents(gazetteer).selectExpr(
            f"'{HIERARCHY}'", "district", "array(province, city)"
        )
    )
    maps = defaultdict(dict)
    district_parents = defaultdict(set)
    for map_name, key, places in zip(
        *collect_bounded(entries, MAX_PLACES, "gazetteer").to_pydict().values()
    ):
        if map_name == HIERARCHY:
            district_parents[key].add(tuple(places))
        else:
            maps[map_name][key] = places[0]
    return Gazetteer(
        full_names={level: maps[level] for level in LOCATION_FIELDS},
        city_provinces=maps[CITY_PROVINCES],
        district_parents={
            district: sorted(parents) for district, parents in district_parents.items()
        },
    )


def to_suffix_list(suffixes: DataFrame) -> list[str]:
    """Collect the distinct non-empty legal forms from (list_pos, suffix), in match priority order."""
    sorted_suffixes = collect_bounded(
        suffixes, MAX_SUFFIXES, "list of legal forms"
    ).sort_by("list_pos")
    return list(dict.fromkeys(filter(None, sorted_suffixes["suffix"].to_pylist())))
