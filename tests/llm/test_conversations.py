"""Test conversation repair against an exhaustive search over edit sequences. All chat turns are synthetic."""

import hashlib
import heapq
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from namelink.llm.conversations import repair_conversations, summarize_repairs
from namelink.llm.role_grammar import CHAT_GRAMMAR, EditCosts, RoleGrammar, Token
from tests.support import assert_same_rows, create_df, rows

SCHEMA = "conv_id long, turn long, role string, text string"
WHITE_SPACE = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}


def plain_edits(
    tokens: list[Token], whole: str = "(s?(ua)+)?", begun: str = "s?(ua)*u?"
) -> tuple[int, str, str]:
    """Search edit sequences in (cost, audit) order, without merging states, and return the first with valid roles."""
    queue = [(0, "", "", 0)]
    while True:
        cost, audit, roles, position = heapq.heappop(queue)
        if position == len(tokens) and re.fullmatch(whole, roles):
            return cost, audit, roles
        edits = [(2, "I", initial, 0) for initial in ROLES]
        if position < len(tokens):
            initial, must_delete, truncated = tokens[position]
            edits.append((3, "D", "", 1))
            if not must_delete:
                edits += [
                    (truncated, "K", initial or "?", 1),
                    *((2 + truncated, "R", other, 1) for other in ROLES),
                ]
        for edit_cost, edit_code, role, consumed in edits:
            if re.fullmatch(begun, roles + role):
                heapq.heappush(
                    queue,
                    (
                        cost + edit_cost,
                        audit + edit_code,
                        roles + role,
                        position + consumed,
                    ),
                )


def reference_repair(
    turns: list[tuple], find_edits=plain_edits
) -> tuple[tuple, list[tuple]]:
    """Return the expected report and repaired turns for one conversation's (turn, role, text) rows."""
    filled = [(turn, role or "", text or "") for turn, role, text in turns]
    ordered = sorted(
        filled, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
    )
    faults = []
    for index, (_, role, text) in enumerate(ordered):
        content = text.strip(WHITE_SPACE)
        is_duplicate = (role, text) in [row[1:] for row in ordered[:index]]
        faults.append(
            "b"
            if not content
            else "d" if is_duplicate else "t" if content[-1] not in ".!?" else "-"
        )
    tokens = [
        Token(role[:1], fault in "bd", fault == "t")
        for (_, role, _), fault in zip(ordered, faults)
    ]
    cost, audit, roles = find_edits(tokens)
    source_turns, repaired = iter(ordered), []
    for edit in audit:
        turn, role, text = (None, None, "") if edit == "I" else next(source_turns)
        if edit != "D":
            repaired.append(
                (
                    len(repaired),
                    turn,
                    role if edit == "K" else ROLES[roles[len(repaired)]],
                    text,
                    edit,
                )
            )
    turn_numbers = {turn for turn, _, _ in ordered} - {None}
    n_gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    n_invalid_transitions = sum(
        a.initial + b.initial not in ("su", "ua", "au")
        for a, b in itertools.pairwise(tokens)
    )
    return (
        n_gaps,
        *map(faults.count, "bdt"),
        n_invalid_transitions,
        cost,
        audit,
    ), repaired


def reference_summary(turns: list[tuple], conv_ids: set) -> list[tuple]:
    summary = []
    for conv_id in conv_ids:
        report, repaired = reference_repair(
            [row[1:] for row in turns if row[0] == conv_id]
        )
        transcript = "\n".join(f"{role}:{text}" for _, _, role, text, _ in repaired)
        summary.append(
            (conv_id, *report, hashlib.sha256(transcript.encode()).hexdigest())
        )
    return summary


def assert_matches_reference(
    spark, turns: list[tuple], find_edits=plain_edits, **options
) -> None:
    repair = repair_conversations(
        create_df(spark, SCHEMA, turns).repartition(3), **options
    )
    conv_ids = {row[0] for row in turns}
    expected = {
        key: reference_repair([row[1:] for row in turns if row[0] == key], find_edits)
        for key in conv_ids
    }
    assert_same_rows(
        repair.report, [(key, *report) for key, (report, _) in expected.items()]
    )
    assert_same_rows(
        repair.turns,
        [(key, *row) for key, (_, repaired) in expected.items() for row in repaired],
    )


def test_parser_finds_minimum_cost_edits_for_all_short_conversations():
    token_types = [
        Token(initial, False, truncated)
        for initial in "suaX"
        for truncated in (False, True)
    ]
    for length in range(5):
        for tokens in itertools.product(
            [*token_types, Token("u", True, False)], repeat=length
        ):
            assert CHAT_GRAMMAR.repair(tokens)[2:] == plain_edits(list(tokens))


def test_supports_ambiguous_grammar_with_tool_calls():
    grammar = RoleGrammar(
        {"C": ["", "CuR", "Cua"], "R": ["a", "Rta"]}, ["user", "assistant"]
    )
    for initials in itertools.product("uat", repeat=5):
        tokens = [Token(initial, False, False) for initial in initials]
        assert (
            grammar.repair(tokens)[2:4]
            == plain_edits(tokens, "(ua(ta)*)*", "[uat]*")[:2]
        )


def test_edit_costs_determine_selected_repair():
    tokens = [Token(initial, False, False) for initial in "uua"]
    cheap_delete_grammar = RoleGrammar(
        {"C": ["", "Cua"]}, ["user", "assistant"], EditCosts(delete=1)
    )
    assert (
        CHAT_GRAMMAR.repair(tokens).audit,
        cheap_delete_grammar.repair(tokens).audit,
    ) == ("KIKK", "DKK")


@pytest.mark.parametrize(
    ("rules", "problem"),
    [({"C": ["", "uaC"]}, "without bound"), ({"C": ["sua"]}, "Insertions")],
)
def test_rejects_invalid_grammars(rules, problem):
    with pytest.raises(ValueError, match=problem):
        RoleGrammar(rules, ["user", "assistant"])


@pytest.mark.parametrize("section_turns", [1, 3, 10_000])
def test_random_conversations_with_nulls_ties_and_duplicates(spark, section_turns):
    rng = random.Random(section_turns)
    roles = ["user", "assistant"] * 3 + ["system", "agent", "User", "Xenon", "", None]
    texts = [
        "Hi.",
        "Why? \t",
        "Yes!",
        "Fine.",
        "So.",
        "and then",
        "Wide.　",
        "Hi. ",
        "",
        " \v",
        None,
    ]
    turns = [
        (
            conv_id,
            rng.choice([None, *range(-2, 9)]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(120)]
        for _ in range(rng.randint(1, 6))
    ]
    assert_matches_reference(
        spark, turns + rng.sample(turns, 40), section_turns=section_turns
    )


def test_skewed_conversation_split_into_sections_matches_unsplit_repair(
    spark, as_if_large
):
    rng = random.Random(0)
    texts = [
        *(f"Turn {i}." for i in range(900)),
        *(f"cut {i}" for i in range(90)),
        *["Ok."] * 300,
    ]
    turns = [
        (1, i // 2 * 3, rng.choice([*ROLES.values()]), rng.choice(texts))
        for i in range(900)
    ]
    turns += [(1, 30, "user", "Again.")] * 200 + [
        (1, None, "system", f"Rule {i}.") for i in range(70)
    ]
    assert_matches_reference(
        spark,
        [*turns, (2, 0, "user", "Alone.")],
        lambda tokens: CHAT_GRAMMAR.repair(tokens)[2:],
        section_turns=32,
    )


def test_summary_handles_long_texts_missing_conversations_and_conflicting_columns(
    spark,
):
    long_text = "é" * 2_000_000
    turns = [
        (1, 0, "user", f"{long_text}."),
        (1, 1, "user", f"{long_text}!"),
        (1, 2, "user", f"{long_text}."),
    ]
    turns += [
        (2, None, None, None),
        (None, 2**62, "assistant", "Yes."),
        (None, -(2**61), "user", "Well?"),
    ]
    conflicting_columns = dict.fromkeys(
        ["content", "place", "fault", "audit", "cost", "rank", "edit", "a.b"],
        F.lit("extra"),
    )
    summary = summarize_repairs(
        create_df(spark, SCHEMA, turns).withColumns(conflicting_columns),
        create_df(spark, "conv_id long", [1, 3, 3]),
    )
    assert_same_rows(summary, reference_summary(turns, {None, 1, 2, 3}))


def test_supports_string_ids_and_empty_input(spark):
    turns = create_df(
        spark,
        "conv_id string, turn int, role string, text string",
        [("a", 0, "user", "Hi.")],
    )
    expected = [("a", 0, 0, "user", "Hi.", "K"), ("a", 1, None, "assistant", "", "I")]
    assert_same_rows(repair_conversations(turns).turns, expected)
    assert rows(summarize_repairs(turns.limit(0), turns.limit(0))) == []
