"""Parse names into locations, brand, trade, legal suffix and core. Every step except tokenization is a projection."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namelink.functions.compare import COMPOSITION_FIELDS, NAME_FIELDS, LOCATION_FIELDS
from namelink.functions.legal_form import (
    branch_tail,
    drop_development_zones,
    legal_form,
)
from namelink.functions.lookup import build_lookup
from namelink.functions.text import drop_brackets, drop_suffix
from namelink.operators.dictionaries import Gazetteer
from namelink.operators.numbering import ROW_KEY, apply_with_row_key
from namelink.operators.segmentation import Segmenter
from namelink.operators.sizing import select_with_pushdown_barrier

Step = dict[str, Column] | Callable[[DataFrame], DataFrame]
"""A parsing step: either columns to add, which may reference earlier steps' columns, or a function that adds columns."""


def split_legal_form(
    names: DataFrame, suffixes: Sequence[str], name: Column | str = "company_name"
) -> DataFrame:
    """Add `stem`, `legal_form`, `branch_tail` and `suffix` (the legal form plus branch tail, without parentheses)."""
    return _apply_steps(
        names,
        name,
        _suffix_steps(suffixes),
        ("stem", "legal_form", "branch_tail", "suffix"),
    )


def tagged_tokens(
    names: DataFrame, segmenter: Segmenter, key: str, name: str = "company_name"
) -> DataFrame:
    """Return one (key, token_no, token, tag, in_lexicon) row per token of each name. `token_no` is 1-based."""
    tokens = segmenter.with_tokens(names.select(key, name), F.col(name), name).select(
        key, F.posexplode(name)
    )
    return tokens.selectExpr(
        key,
        "pos + 1 AS token_no",
        "col.word AS token",
        "nvl(col.tag, '') AS tag",
        "col.tag IS NOT NULL AS in_lexicon",
    )


class NameParser:
    """Parses names without normalizing them. Missing fields are empty strings, never null."""

    def __init__(
        self, segmenter: Segmenter, gazetteer: Gazetteer, suffixes: Sequence[str]
    ):
        self.segmenter = segmenter
        self.gazetteer = gazetteer
        self.suffixes = suffixes
        self._written = [*_suffix_steps(suffixes), *_place_steps(segmenter, gazetteer)]
        self._inferred = [*self._written, *_inference_steps(gazetteer)]

    def written_places(
        self, names: DataFrame, name: Column | str = "company_name"
    ) -> DataFrame:
        """Add the full names of the locations explicit in each name, and `core`, the stem with them removed."""
        return apply_with_row_key(
            names,
            lambda keyed: _apply_steps(keyed, name, self._written, COMPOSITION_FIELDS),
        )

    def parse(
        self,
        names: DataFrame,
        fields: Sequence[str] = NAME_FIELDS,
        name: Column | str = "company_name",
    ) -> DataFrame:
        """Add the requested `fields` of each name, inferring a missing province or city from the gazetteer.

        In addition to the seven name fields, `fields` may include `inferred`, which flags an inferred location.
        """
        extra_steps = (
            _brand_and_trade_steps() if {"brand", "trade"} & set(fields) else []
        )
        return apply_with_row_key(
            names,
            lambda keyed: _apply_steps(
                keyed, name, [*self._inferred, *extra_steps], fields
            ),
        )


def _suffix_steps(suffixes: Sequence[str]) -> list[Step]:
    return [
        {"_name": drop_development_zones("_name")},
        {"branch_tail": branch_tail("_name")},
        {"_name": drop_suffix("_name", "branch_tail")},
        {"legal_form": legal_form("_name", suffixes)},
        {
            "stem": drop_suffix("_name", "legal_form"),
            "suffix": drop_brackets(F.concat("legal_form", "branch_tail")),
        },
    ]


def _place_steps(segmenter: Segmenter, gazetteer: Gazetteer) -> list[Step]:
    """Build steps that assign each location level the first token tagged for it and not used by a higher level.

    `_marks` encodes the roles in each token's tag as four characters, e.g. "pc--" for a token that can be a province
    or a city, so a token can be located with a character search. Positions are 1-based, and 0 means not found.
    """
    marks_sql = " || ".join(
        f"if(contains(tag, '{role}'), '{role[0]}', '-')"
        for role in (*LOCATION_FIELDS, "trade")
    )
    steps = [
        lambda names: segmenter.with_lexicon_tokens(
            names.drop("_name"), F.col("stem"), "_tokens"
        ),
        {
            "_words": F.col("_tokens.word"),
            "_marks": F.expr(
                f"array_join(transform(_tokens.tag, tag -> {marks_sql}), '')"
            ),
        },
    ]
    unassigned_marks_sql = "'----' || _marks"
    for level in LOCATION_FIELDS:
        steps.append(
            {
                f"_{level}_at": F.expr(
                    f"int(instr({unassigned_marks_sql}, '{level[0]}') DIV 4)"
                )
            }
        )
        unassigned_marks_sql = (
            f"overlay({unassigned_marks_sql}, '----', 4 * _{level}_at + 1)"
        )
    location_tokens = {
        level: F.expr(f"nvl(get(_words, _{level}_at - 1), '')")
        for level in LOCATION_FIELDS
    }
    full_names = {
        level: F.coalesce(
            build_lookup(gazetteer.full_names[level])(F.col(level)), level
        )
        for level in LOCATION_FIELDS
    }
    return [
        *steps,
        {
            **location_tokens,
            "_places_at": F.sort_array(
                F.array(*(f"_{level}_at" for level in LOCATION_FIELDS))
            ),
        },
        {
            **full_names,
            "core": drop_brackets(F.expr(_stem_without_places_sql("size(_words)"))),
        },
    ]


def _brand_and_trade_steps() -> list[Step]:
    """Build steps that label tokens as p(lace), t(rade) or b(rand), then extract the first brand and trade runs."""
    role_sql = f"""CASE WHEN array_contains(_places_at, i + 1) THEN 'p'
                    WHEN substr(_marks, 4 * i + 4, 1) = 't' AND contains({_stem_without_places_sql("i")}, word) THEN 't'
                    ELSE 'b' END"""

    def extract_first_run(role_code: str) -> Column:
        start = f"instr(_roles, '{role_code}')"
        length = f"length(regexp_extract(_roles, '{role_code}+', 0))"
        return F.expr(f"array_join(slice(_words, greatest({start}, 1), {length}), '')")

    return [
        {
            "_roles": F.expr(
                f"array_join(transform(_words, (word, i) -> {role_sql}), '')"
            )
        },
        {"brand": extract_first_run("b"), "trade": extract_first_run("t")},
    ]


def _inference_steps(gazetteer: Gazetteer) -> list[Step]:
    """Build steps that infer a missing province from the city, or a missing city and province from the district.

    A district resolves to its only parent, or to its first parent within the province given in the name.
    `_parents` holds two parallel arrays: the provinces and the cities that contain the district.
    """
    lookup_parents = build_lookup(
        {
            district: list(zip(*parents))
            for district, parents in gazetteer.district_parents.items()
        },
        "array<array<string>>",
    )
    parent_index_sql = "if(province = '' AND size(_parents[0]) = 1, 0, int(array_position(_parents[0], province)) - 1)"
    implied_province, implied_city = (
        f"get(_parents[{level}], {parent_index_sql})" for level in (0, 1)
    )
    province = (
        F.when(F.expr("province != ''"), F.col("province"))
        .when(
            F.expr("city != ''"),
            F.coalesce(build_lookup(gazetteer.city_provinces)(F.col("city")), "city"),
        )
        .otherwise(F.expr(f"nvl({implied_province}, '')"))
    )
    is_inferred = F.expr(
        f"{implied_city} IS NOT NULL OR (province = '' AND city != '')"
    )
    return [
        {"_parents": F.when(F.expr("city = ''"), lookup_parents(F.col("district")))},
        {
            "province": province,
            "city": F.expr(f"nvl({implied_city}, city)"),
            "inferred": is_inferred,
        },
    ]


def _stem_without_places_sql(n_tokens: str) -> str:
    """Build SQL that removes from the stem, in order, all occurrences of each location in its first `n_tokens` tokens."""
    stem_sql = "stem"
    for position in (f"_places_at[{index}]" for index in range(len(LOCATION_FIELDS))):
        stem_sql = f"replace({stem_sql}, if({position} > 0 AND {position} <= {n_tokens}, _words[{position} - 1], ''))"
    return stem_sql


def _apply_steps(
    names: DataFrame, name: Column | str, steps: list[Step], fields: Sequence[str]
) -> DataFrame:
    """Apply the steps and add `fields`. Other input columns are temporarily renamed so that no step overwrites them."""
    passthrough_columns = [column for column in names.columns if column not in fields]
    alias_to_column = {
        column if column in ROW_KEY else f"_kept_{index}": column
        for index, column in enumerate(passthrough_columns)
    }
    df = names.select(
        *(names[column].alias(alias) for alias, column in alias_to_column.items()),
        F.nvl(name, F.lit("")).alias("_name"),
    )
    for step in steps:
        df = step(df) if callable(step) else df.withColumns(step)
    restored_columns = [
        F.col(alias).alias(column) for alias, column in alias_to_column.items()
    ]
    return select_with_pushdown_barrier(
        df, restored_columns, **{field: F.col(field) for field in fields}
    )
