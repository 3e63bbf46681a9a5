"""Detect faults in conversations and repair their role sequences with minimum-cost edits.

Repairs are planned on hashes and flags, so the texts are shuffled only once, to join them with their edits. Turns are
range-partitioned, sorted and parsed in bounded-size sections, so a conversation of any length can be split across
tasks. A section that may belong to a longer conversation is parsed from every top-of-stack state, and the minimum-cost
path through all sections is then selected from their costs alone. The result matches parsing the conversation whole.
"""

import functools
import hashlib
import itertools
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from namelink.llm.batches import (
    rows_to_batches,
    configure_arrow_batch_size,
    batches_to_rows,
)
from namelink.llm.documents import store, text_or_empty
from namelink.llm.role_grammar import (
    ACCEPTED,
    CHAT_GRAMMAR,
    START,
    Transition,
    RoleGrammar,
    Token,
    find_min_cost_paths,
)
from namelink.operators.skew import lookup_join, top_n_per_key

SECTION_TURNS = 10_000

# Turns with the same number and role are sorted by a text prefix of this length, then by a hash of the full text.
_SORT_PREFIX_CHARS = 64

_WHITE_SPACE = r"\x20\x09-\x0D"
_FAULT_TYPES = ("blank", "duplicate", "truncated")
_COUNT_COLUMNS = ("gaps", *_FAULT_TYPES, "illegal")
_REPAIR_CACHE_SIZE = 512

_BOUNDARY_TURN_TYPE = pa.struct({"turn": pa.int64(), "initial": pa.string()})
_REPAIR_PATH_TYPE = pa.struct(
    {
        "entry": pa.int32(),
        "exit": pa.int32(),
        "cost": pa.int64(),
        "rank": pa.int32(),
        "size": pa.int32(),
    }
)
_SECTION_FIELDS = {
    "section": pa.int64(),
    "is_whole": pa.bool_(),
    "first": _BOUNDARY_TURN_TYPE,
    "last": _BOUNDARY_TURN_TYPE,
    **dict.fromkeys(_COUNT_COLUMNS, pa.int64()),
    "ways": pa.list_(_REPAIR_PATH_TYPE),
    "repairs": pa.list_(pa.struct({"audit": pa.string(), "roles": pa.string()})),
    "contents": pa.list_(pa.binary()),
    "copies": pa.list_(pa.int64()),
}
_SELECTED_PATH_SCHEMA = pa.schema(
    {
        "section": pa.int64(),
        "way": pa.int32(),
        **dict.fromkeys(["offset", "seam_gaps", "seam_illegal"], pa.int64()),
    }
)
_EDITED_TURN_FIELDS = {
    "position": pa.int64(),
    "edit": pa.string(),
    "new_role": pa.string(),
    "content": pa.binary(),
}


@dataclass(frozen=True)
class RepairResult:
    """The `report` (conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit) and the repaired `turns`.

    `turns` has columns (conv_id, position, turn, role, text, edit). `position` is zero-based and `turn` is the original
    turn number. Inserted turns have a null `turn` and empty text. `edit` is the turn's edit code in the audit string.
    """

    report: DataFrame
    turns: DataFrame


class _Turn(NamedTuple):
    """A distinct turn and its row count. `fault` applies to the first occurrence."""

    conv_id: object
    place: int
    turn: int | None
    initial: str
    fault: str | None
    content: bytes
    copies: int


def repair_conversations(
    turns: DataFrame,
    grammar: RoleGrammar = CHAT_GRAMMAR,
    section_turns: int = SECTION_TURNS,
) -> RepairResult:
    """Validate and repair each conversation in `turns` (conv_id, turn, role, text).

    Turns are sorted by number, nulls first, with ties broken by role and text. Each turn has at most one fault, in
    order of precedence: blank (null or whitespace only), duplicate (same role and text as an earlier turn, including
    duplicate rows), truncated (not ending in `.`, `!` or `?`). `gaps` counts the turn numbers missing between the first
    and the last, and `illegal` counts adjacent role pairs that the grammar never allows. Roles are identified by their
    first letter; a null role is treated as empty and is never valid. Blank and duplicate turns are always deleted. Ties
    between minimum-cost repairs go to the lexicographically smallest audit string. Rows with a null `conv_id` form one
    conversation. Other columns are ignored, and an empty input yields empty results.
    """
    configure_arrow_batch_size(turns.sparkSession)
    id_field = {"conv_id": to_arrow_type(turns.schema["conv_id"].dataType)}
    role, text = (text_or_empty(name).alias(name) for name in ("role", "text"))
    normalized = turns.select("conv_id", F.col("turn").cast("long"), role, text)
    hashed = normalized.withColumn(
        "content", F.expr("unhex(sha2(to_json(struct(conv_id, role)) || text, 256))")
    )
    schema = pa.schema(id_field | _SECTION_FIELDS)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_repair = functools.lru_cache(_REPAIR_CACHE_SIZE)(grammar.repair)
        for chunk in itertools.batched(
            map(_Turn._make, batches_to_rows(batches)), section_turns
        ):
            yield from rows_to_batches(
                _build_sections(chunk, grammar, cached_repair), schema
            )

    sections = store(
        _deduplicate_and_sort_turns(hashed).mapInArrow(
            parse_partition, from_arrow_schema(schema)
        ),
        "sections",
    )
    best_repairs = _with_best_repair(sections, grammar)
    return RepairResult(
        _build_report(best_repairs, grammar),
        _apply_edits(
            best_repairs, hashed, grammar, pa.schema(id_field | _EDITED_TURN_FIELDS)
        ),
    )


def compute_transcript_digests(turns: DataFrame) -> DataFrame:
    """Return (conv_id, sha256), hashing each conversation's repaired turns as newline-separated `role:text` lines.

    SHA-256 cannot be parallelized, so a single task streams each conversation without loading all of it into memory.
    """
    schema = pa.schema(
        {
            "conv_id": to_arrow_type(turns.schema["conv_id"].dataType),
            "sha256": pa.string(),
        }
    )

    def hash_transcripts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, lines in itertools.groupby(
            batches_to_rows(batches), lambda row: row[0]
        ):
            digest = hashlib.sha256()
            for _, line in lines:
                digest.update(line)
            yield conv_id, digest.hexdigest()

    configure_arrow_batch_size(turns.sparkSession)
    line_expr = "binary(if(position = 0, '', '\\n') || role || ':' || text) AS line"
    lines = turns.selectExpr("conv_id", "position", line_expr).repartition("conv_id")
    ordered = lines.sortWithinPartitions("conv_id", "position").drop("position")
    return ordered.mapInArrow(
        lambda batches: rows_to_batches(hash_transcripts(batches), schema),
        from_arrow_schema(schema),
    )


def summarize_repairs(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Return the repair report and transcript digest (`repaired_sha256`) of each conversation in `turns` or `conv_ids`.

    A conversation with no turns gets zeros, an empty audit string and the digest of the empty string.
    """
    result = repair_conversations(turns)
    dfs = (
        result.report,
        compute_transcript_digests(result.turns),
        conv_ids.select("conv_id").distinct(),
    )
    unioned = functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    return unioned.groupBy("conv_id").agg(
        *(
            F.expr(f"nvl(max({name}), 0L) AS {name}")
            for name in (*_COUNT_COLUMNS, "cost")
        ),
        F.expr("nvl(max(audit), '') AS audit"),
        F.expr("nvl(max(sha256), sha2('', 256)) AS repaired_sha256"),
    )


def _deduplicate_and_sort_turns(hashed: DataFrame) -> DataFrame:
    """Return globally sorted `_Turn` rows. Duplicate rows are aggregated into counts first to avoid sort key skew."""
    fault = F.when(~F.col("text").rlike(f"[^{_WHITE_SPACE}]"), "blank").when(
        ~F.col("text").rlike(rf"[.!?][{_WHITE_SPACE}]*+\z"), "truncated"
    )
    text_prefix = F.substring("text", 1, _SORT_PREFIX_CHARS).alias("opening")
    flagged = hashed.select(
        "conv_id", "turn", "role", text_prefix, "content", fault.alias("fault")
    )
    deduplicated = store(
        flagged.groupBy(*flagged.columns).agg(F.count("*").alias("copies")), "turns"
    )
    # Wrap the turn in a struct so that min() treats null as the smallest value instead of ignoring it.
    earliest = F.when(F.count("*") > 1, F.min(F.struct("turn"))).alias("earliest")
    repeated_content = store(
        deduplicated.groupBy("content").agg(earliest).where("earliest IS NOT NULL"),
        "recurring",
    )
    is_duplicate = (
        "earliest IS NOT NULL AND NOT earliest.turn <=> turn AND NOT fault <=> 'blank'"
    )
    return (
        lookup_join(deduplicated, repeated_content, "content", "left")
        .withColumn("fault", F.expr(f"if({is_duplicate}, 'duplicate', fault)"))
        .orderBy("conv_id", "turn", "role", "opening", "content")
        .withColumns(
            {
                "place": F.monotonically_increasing_id(),
                "initial": F.substring("role", 1, 1),
            }
        )
        .select(*_Turn._fields)
    )


def _build_sections(
    chunk: Sequence[_Turn], grammar: RoleGrammar, repair: Callable[[tuple], Transition]
) -> Iterator[tuple]:
    """Yield one section per conversation in a chunk of sorted turns. The first and last may extend beyond the chunk."""
    for conv_id, group in itertools.groupby(chunk, lambda turn: turn.conv_id):
        turns = list(group)
        tokens = tuple(
            Token(
                turn.initial, turn.fault in _FAULT_TYPES[:2], turn.fault == "truncated"
            )
            for turn in turns
        )
        is_first = turns[0] is chunk[0]
        is_last = turns[-1] is chunk[-1]
        if is_first or is_last:
            paths = grammar.partial_repairs(
                tokens, grammar.tops if is_first else [START]
            )
        else:
            paths = [repair(tokens)]
        audits = sorted(path.audit for path in paths)
        yield (
            conv_id,
            turns[0].place,
            not (is_first or is_last),
            *((turn.turn, turn.initial) for turn in (turns[0], turns[-1])),
            *_count_faults(turns, grammar),
            [
                (
                    path.entry,
                    path.exit,
                    path.cost,
                    audits.index(path.audit),
                    len(path.roles),
                )
                for path in paths
            ],
            [(path.audit, path.roles) for path in paths],
            [turn.content for turn in turns],
            [turn.copies for turn in turns],
        )


def _count_faults(turns: Sequence[_Turn], grammar: RoleGrammar) -> list[int]:
    counts = dict.fromkeys(_COUNT_COLUMNS, 0)
    for turn in turns:
        if turn.fault:
            counts[turn.fault] += 1
        if turn.copies > 1:
            counts["blank" if turn.fault == "blank" else "duplicate"] += turn.copies - 1
            counts["illegal"] += (turn.copies - 1) * (
                2 * turn.initial not in grammar.legal_pairs
            )
    for previous, current in itertools.pairwise(turns):
        counts["gaps"] += _count_missing_turns(previous.turn, current.turn)
        counts["illegal"] += (
            previous.initial + current.initial not in grammar.legal_pairs
        )
    return list(counts.values())


def _count_missing_turns(previous: int | None, current: int | None) -> int:
    return 0 if previous is None else max(current - previous - 1, 0)


def _with_best_repair(sections: DataFrame, grammar: RoleGrammar) -> DataFrame:
    """Add each section's `cost`, `audit`, `roles` and `offset` within the best repair of its conversation.

    Only section summaries are grouped by conversation, so a few dozen values are shuffled for thousands of turns.
    """

    def select_best_path(table: pa.Table) -> pa.Table:
        rows = table.sort_by("section").to_pylist()
        steps = [[Transition(*path.values()) for path in row["ways"]] for row in rows]
        selections, offset, prev_turn = [], 0, None
        for row, candidates, path in zip(
            rows, steps, find_min_cost_paths(START, steps)[ACCEPTED]
        ):
            gap = (
                _count_missing_turns(prev_turn["turn"], row["first"]["turn"])
                if prev_turn
                else 0
            )
            is_illegal = (
                bool(prev_turn)
                and prev_turn["initial"] + row["first"]["initial"]
                not in grammar.legal_pairs
            )
            selections.append(
                (row["section"], candidates.index(path), offset, gap, int(is_illegal))
            )
            offset = offset + path.roles
            prev_turn = row["last"]
        return pa.Table.from_batches(
            rows_to_batches(selections, _SELECTED_PATH_SCHEMA), _SELECTED_PATH_SCHEMA
        )

    partial = sections.where("NOT is_whole")
    summaries = partial.select("conv_id", "section", "first", "last", "ways")
    selections = store(
        summaries.groupBy("conv_id").applyInArrow(
            select_best_path, from_arrow_schema(_SELECTED_PATH_SCHEMA)
        ),
        "choices",
    )
    complete = sections.where("is_whole").withColumns(
        dict.fromkeys(_SELECTED_PATH_SCHEMA.names[1:], F.lit(0))
    )
    return complete.unionByName(lookup_join(partial, selections, "section")).selectExpr(
        "* EXCEPT (gaps, illegal, ways, repairs)",
        "gaps + seam_gaps AS gaps",
        "illegal + seam_illegal AS illegal",
        "ways[way].cost AS cost",
        "repairs[way].audit AS audit",
        "repairs[way].roles AS roles",
    )


def _build_report(best_repairs: DataFrame, grammar: RoleGrammar) -> DataFrame:
    """Aggregate sections per conversation, adding a deletion for each duplicate row removed before parsing."""
    steps = "regexp_extract_all(audit, 'I*[^I]|I+', 0)"
    expanded_steps = (
        f"zip_with({steps}, copies, (step, n) -> step || repeat('D', nvl(n, 1) - 1))"
    )
    audit = f"if(array_max(copies) = 1, audit, array_join({expanded_steps}, ''))"
    n_duplicates = "aggregate(copies, 0L, (total, n) -> total + n - 1)"
    return best_repairs.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        F.expr(f"sum(cost + {grammar.costs.delete} * {n_duplicates}) AS cost"),
        F.expr(
            f"array_join(sort_array(collect_list(struct(section, {audit} AS audit))).audit, '') AS audit"
        ),
    )


def _apply_edits(
    best_repairs: DataFrame, hashed: DataFrame, grammar: RoleGrammar, schema: pa.Schema
) -> DataFrame:
    def expand_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, offset, audit, roles, content_hashes in batches_to_rows(batches):
            indexed_roles = enumerate(roles, offset)
            source_hashes = iter(content_hashes)
            for edit in audit:
                content_hash = None if edit == "I" else next(source_hashes)
                if edit != "D":
                    position, initial = next(indexed_roles)
                    yield conv_id, position, edit, (
                        None if edit == "K" else grammar.roles[initial]
                    ), content_hash

    plans = best_repairs.select("conv_id", "offset", "audit", "roles", "contents")
    edits = plans.mapInArrow(
        lambda batches: rows_to_batches(expand_edits(batches), schema),
        from_arrow_schema(schema),
    )
    # Only the first turn per content hash can be retained. Deduplicate within each task before shuffling the texts.
    texts = top_n_per_key(hashed.drop("conv_id"), ["content"], ["turn"], 1)
    retained_turns = edits.hint("merge").join(texts, "content")
    return retained_turns.selectExpr(
        "conv_id", "position", "turn", "nvl(new_role, role) AS role", "text", "edit"
    ).union(
        edits.where("edit = 'I'").selectExpr(
            "conv_id", "position", "NULL", "new_role", "''", "edit"
        )
    )
