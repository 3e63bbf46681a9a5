"""Minimum-cost repair of role sequences against a grammar, using generalized LR (GLR) parsing.

The parser explores all shifts, reductions and edits at once on a graph-structured stack. Forked stacks share their
common prefix, and identical stack tops are merged, keeping the minimum (cost, audit) that reaches them. The audit
string encodes the edits as K(eep), R(erole), D(elete) and I(nsert).
"""

import functools
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

START, ACCEPTED = 0, -1


class EditCosts(NamedTuple):
    """The cost of each edit operation, and the penalty for retaining a truncated turn."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class Token(NamedTuple):
    """The parser token for one turn. `initial` is the first letter of its role, and `doomed` forces its deletion."""

    initial: str
    doomed: bool
    truncated: bool


class Transition(NamedTuple):
    """A sequence of edits from one stack top to another, with the initials of the resulting `roles`."""

    entry: int
    exit: int
    cost: int
    audit: str | int
    roles: str | int


class _Node(NamedTuple):
    """A node in the graph-structured stack. Its LR(0) `state` is a set of (rule index, dot position) items."""

    state: frozenset[tuple[int, int]]
    below: "_Node | None"


class RoleGrammar:
    """A grammar of valid role sequences, defined by production rules such as `{"X": ["ua", "Xua"]}`.

    The first key is the start symbol, and letters without a rule are terminals (role initials). Rules may be ambiguous
    or empty. Repetition must use left recursion, which bounds the stack depth and keeps the stack graph finite.
    `roles` lists the full names of the roles that an edit may assign.
    """

    def __init__(
        self,
        rules: Mapping[str, Sequence[str]],
        roles: Sequence[str],
        costs: EditCosts = EditCosts(),
    ):
        if min(costs.rerole, costs.delete, costs.insert) < 1:
            raise ValueError("Every edit must cost something")
        self.roles = {role[0]: role for role in roles}
        self.costs = costs
        self._rules = [
            ("", next(iter(rules))),
            *((name, body) for name, bodies in rules.items() for body in bodies),
        ]
        terminals = sorted(
            {symbol for _, body in self._rules for symbol in body} - set(rules)
        )

        # Number stack tops in discovery order so their IDs are consistent across tasks.
        tops = [_Node(self._closure({(0, 0)}), None)]
        self._shifts: list[list[tuple[str, int]]] = []
        self._accepting: list[bool] = []
        for top in tops:
            forks = self._reductions(top)
            shifted = [
                (terminal, node)
                for terminal in terminals
                for fork in forks
                if (node := self._push(fork, terminal))
            ]
            tops.extend(node for _, node in shifted if node not in tops)
            self._shifts.append(
                [(terminal, tops.index(node)) for terminal, node in shifted]
            )
            self._accepting.append(any((0, 1) in fork.state for fork in forks))
        self.tops = range(len(tops))
        self.legal_pairs = {
            a + b
            for shifts in self._shifts
            for a, top in shifts
            for b, _ in self._shifts[top]
        }
        self._moves: dict[Token, list[Transition]] = {}
        if not any(transition.entry == START for transition in self._endings):
            raise ValueError(
                "Insertions alone must be able to make a grammatical conversation"
            )

    def repair(self, tokens: Sequence[Token]) -> Transition:
        """Return the minimum-cost repair of a complete conversation."""
        return _merge_transitions(
            START,
            find_min_cost_paths(START, [*map(self._edits, tokens), self._endings])[
                ACCEPTED
            ],
        )

    def partial_repairs(
        self, tokens: Sequence[Token], entries: Iterable[int]
    ) -> list[Transition]:
        """Return a conversation chunk's minimum-cost repairs from each entry to each stack top and to acceptance."""
        identity_transitions = [Transition(top, top, 0, "", "") for top in self.tops]
        steps = [*map(self._edits, tokens), identity_transitions + self._endings]
        return [
            _merge_transitions(entry, path)
            for entry in entries
            for path in find_min_cost_paths(entry, steps).values()
        ]

    def _edits(self, token: Token) -> list[Transition]:
        """Return the minimum-cost transition consuming `token` per pair of tops: any insertions, then its own edit."""
        if token not in self._moves:
            truncation_penalty = self.costs.truncated * token.truncated
            transitions = []
            for entry, top, cost, audit, roles in self._insertions:
                transitions.append(
                    Transition(entry, top, cost + self.costs.delete, audit + "D", roles)
                )
                for terminal, next_top in () if token.doomed else self._shifts[top]:
                    if terminal == token.initial:
                        transitions.append(
                            Transition(
                                entry,
                                next_top,
                                cost + truncation_penalty,
                                audit + "K",
                                roles + terminal,
                            )
                        )
                    elif terminal in self.roles:
                        total_cost = cost + truncation_penalty + self.costs.rerole
                        transitions.append(
                            Transition(
                                entry,
                                next_top,
                                total_cost,
                                audit + "R",
                                roles + terminal,
                            )
                        )
            self._moves[token] = list(
                {
                    transition[:2]: transition
                    for transition in sorted(transitions, reverse=True)
                }.values()
            )
        return self._moves[token]

    @functools.cached_property
    def _insertions(self) -> list[Transition]:
        """The shortest insertion sequence (possibly empty) from each stack top to every top reachable by insertions."""
        transitions = []
        for entry in self.tops:
            reached = [Transition(entry, entry, 0, "", "")]
            for _, top, cost, audit, roles in reached:
                for terminal, next_top in self._shifts[top]:
                    if terminal in self.roles and all(
                        transition.exit != next_top for transition in reached
                    ):
                        reached.append(
                            Transition(
                                entry,
                                next_top,
                                cost + self.costs.insert,
                                audit + "I",
                                roles + terminal,
                            )
                        )
            transitions += reached
        return transitions

    @functools.cached_property
    def _endings(self) -> list[Transition]:
        return [
            transition._replace(exit=ACCEPTED)
            for transition in self._insertions
            if self._accepting[transition.exit]
        ]

    def _reductions(self, top: _Node) -> list[_Node]:
        """Return `top` and every stack top reachable from it by reductions alone."""
        forks = [top]
        for fork in forks:
            for rule, dot in sorted(fork.state):
                name, body = self._rules[rule]
                if name and dot == len(body):
                    ancestor = functools.reduce(lambda node, _: node.below, body, fork)
                    if (reduced := self._push(ancestor, name)) not in forks:
                        forks.append(reduced)
        return forks

    def _push(self, top: _Node, symbol: str) -> _Node | None:
        kernel = {
            (rule, dot + 1)
            for rule, dot in top.state
            if self._rules[rule][1][dot : dot + 1] == symbol
        }
        if not kernel:
            return None
        state, node = self._closure(kernel), top
        while node:
            if node.state == state:
                raise ValueError(
                    "The stack of this grammar can grow without bound; write repetition left-recursively"
                )
            node = node.below
        return _Node(state, top)

    def _closure(self, kernel: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        items = list(kernel)
        for rule, dot in items:
            next_symbol = self._rules[rule][1][dot : dot + 1]
            predicted_items = [
                (index, 0)
                for index, (name, _) in enumerate(self._rules)
                if name and name == next_symbol
            ]
            items.extend(item for item in predicted_items if item not in items)
        return frozenset(items)


def find_min_cost_paths(
    entry: int, steps: Iterable[Sequence[Transition]]
) -> dict[int, list[Transition]]:
    """Return the path with the minimum total (cost, audit) to each reachable top, taking one transition per step.

    No audit within a step is a prefix of another, so comparing full audits is equivalent to comparing (rank of the
    audit so far, audit of the transition). Merge time is therefore independent of audit length.
    """
    frontier = {entry: (0, 0, None)}
    for transitions in steps:
        candidates_by_top = defaultdict(list)
        for transition in transitions:
            if transition.entry in frontier:
                cost, rank, _ = frontier[transition.entry]
                candidates_by_top[transition.exit].append(
                    (cost + transition.cost, (rank, transition.audit), transition)
                )
        best_by_top = {
            top: min(candidates) for top, candidates in candidates_by_top.items()
        }
        audits = sorted(audit for _, audit, _ in best_by_top.values())
        frontier = {
            top: (
                cost,
                audits.index(audit),
                (transition, frontier[transition.entry][2]),
            )
            for top, (cost, audit, transition) in best_by_top.items()
        }
    return {
        top: _backtrack_path(backpointer)
        for top, (_, _, backpointer) in frontier.items()
    }


def _backtrack_path(backpointer: tuple | None) -> list[Transition]:
    transitions = []
    while backpointer:
        transition, backpointer = backpointer
        transitions.append(transition)
    return transitions[::-1]


def _merge_transitions(entry: int, path: Sequence[Transition]) -> Transition:
    _, exits, costs, audits, roles = zip(*path)
    return Transition(entry, exits[-1], sum(costs), "".join(audits), "".join(roles))


# A conversation is either empty, or an optional system prompt followed by one or more user-assistant exchanges.
CHAT_GRAMMAR = RoleGrammar(
    {"C": ["", "PX"], "P": ["", "s"], "X": ["ua", "Xua"]}, roles=["user", "assistant"]
)
