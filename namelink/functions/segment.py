"""Choosing words from a lattice: the array of all (start, stop, value) at which lexicon words stand in a text.

Positions count UTF-8 bytes from 1, so that any part of a text is reached in constant time. The functions here take and
return SQL. Their work is in proportion to the lattice, also for a text in which every position is spanned by a word.
"""

from collections.abc import Callable

from namelink.functions.text import HAN

# How text between the chosen words is cut: Han characters stay together, and so may ASCII letters and digits.
TOKEN_RUN_PATTERN = f"(?s)[A-Za-z0-9]++|{HAN}++|."
HAN_RUN_PATTERN = f"(?s){HAN}++|."

_MIN_CHUNK_SIZE = 32


def forward_maximum_match(lattice: str) -> str:
    """Going from left to right, the longest word wherever one starts.

    A word that is `glued` starts inside a run of ASCII letters and digits. It counts only right after another word.
    """
    longest = "filter(every, (m, i) -> NOT m.start <=> get(every, i + 1).start)"
    by_start = _let("every", f"sort_array({lattice})", longest)
    fits = "if(item.glued, item.start = {0}, item.start >= {0})".format
    take = f"if({fits('coalesce(try_element_at(taken, -1).stop, beginning)')}, array_append(taken, item), taken)"

    def chosen(size: str) -> str:
        none = "array_repeat(get(ordered, 0), 0)"
        return f"aggregate({_chunk_items_sql('ordered', size, size)}, {none}, (taken, item) -> {take})"

    return _let(
        "ordered",
        by_start,
        _fold_in_chunks(
            "ordered", "1", f"if({fits('state')}, item.stop, state)", chosen
        ),
    )


def find_max_weight_path(lattice: str) -> str:
    """The words that do not overlap and have the greatest total `value`; of equal choices, that with most words.

    A pass from the right keeps the best continuation, followed by those whose first word spans the position. Wherever
    no word does, the problem falls apart and only the best is left. A pass from the left then follows the best ones.
    """
    by_stop = f"sort_array(transform({lattice}, m -> struct(m.stop, m))).m"
    nothing = "array(named_struct('total', 0D, 'n', 0, 'start', 2147483647, 'stop', 0))"
    longer = "named_struct('total', best.total + item.value, 'n', best.n + 1, 'start', item.start, 'stop', item.stop)"
    extend = _let(
        "best",
        "array_max(filter(state, way -> way.start >= item.stop))",
        f"concat(array(best, {longer}), filter(state, way -> way.start < item.stop))",
    )
    linked = "transform(ordered, (m, i) -> struct(m.start, m.stop, ways[i][0] AS next))"
    follow = "if(item.start = state.start AND item.stop = state.stop, item.next, state)"
    taken = "filter(ordered, (m, i) -> wanted[i].n > wanted[i + 1].n)"
    forward = _let(
        "linked",
        linked,
        _let("wanted", scan_left("linked", "array_max(ways[0])", follow), taken),
    )
    backward = _let(
        "backwards",
        "reverse(ordered)",
        f"reverse({scan_left('backwards', nothing, extend)})",
    )
    return _let("ordered", by_stop, _let("ways", backward, forward))


def tokens(data: str, words: str, pattern: str) -> str:
    """The (word, value) that make up the bytes `data`: the chosen `words`, and what `pattern` finds between them."""

    def part(start: str, stop: str) -> str:
        return f"string(substring(bytes, {start}, {stop} - {start}))"

    def unknown(start: str, stop: str) -> str:
        pieces = f"regexp_extract_all({part(start, stop)}, r'{pattern}', 0)"
        return f"transform({pieces}, piece -> named_struct('word', piece, 'value', get(chosen, -1).value))"

    word = f"named_struct('word', {part('m.start', 'm.stop')}, 'value', m.value)"
    gap = "coalesce(get(chosen, i - 1).stop, 1)"
    up_to_word = f"if({gap} = m.start, array({word}), array_append({unknown(gap, 'm.start')}, {word}))"
    end = "length(bytes) + 1"
    last_gap = "coalesce(try_element_at(chosen, -1).stop, 1)"
    rest = f"if({last_gap} = {end}, array(), {unknown(last_gap, end)})"
    every = f"flatten(array_append(transform(chosen, (m, i) -> {up_to_word}), {rest}))"
    # Reading a binary column copies all of it, so it is read only once.
    return _let("bytes", data, _let("chosen", words, every))


def scan_left(items: str, initial: str, step: str) -> str:
    """Every state of a fold over an array: the `initial` one, and what `step` makes of each `state` and `item`."""
    note = f"(seen, item) -> concat(seen, transform(array(element_at(seen, -1)), state -> {step}))"

    def states(size: str) -> str:
        return f"aggregate({_chunk_items_sql(items, size, f'{size} - 1')}, array(beginning), {note})"

    return _fold_in_chunks(items, initial, step, states)


def _fold_in_chunks(
    items: str, initial: str, step: str, results: Callable[[str], str]
) -> str:
    """The arrays that `results` makes, given their size, of each stretch `number` of a fold and its `beginning` state.

    Adding to an array copies it. So the array is split into short stretches: a first fold notes only the state at the
    beginning of each, and then each stretch lists its own results.
    """
    size = f"greatest({_MIN_CHUNK_SIZE}, int(cbrt(size({items}))))"
    whole = _slice_sql(items, f"(size(firsts) - 1) * {size}", size)
    skip = f"array_append(firsts, aggregate({whole}, element_at(firsts, -1), (state, item) -> {step}))"
    firsts = f"aggregate(array_repeat(0, int(size({items}) DIV {size})), array({initial}), (firsts, unused) -> {skip})"
    return f"flatten(transform({firsts}, (beginning, number) -> {results(size)}))"


def _chunk_items_sql(items: str, size: str, most: str) -> str:
    return _slice_sql(
        items, f"number * {size}", f"least({most}, size({items}) - number * {size})"
    )


def _slice_sql(items: str, first: str, count: str) -> str:
    # The built-in `slice` takes time in proportion to the whole array.
    return f"transform(array_repeat({first}, {count}), (offset, place) -> {items}[offset + place])"


def _let(name: str, value: str, body: str) -> str:
    return f"transform(array({value}), {name} -> {body})[0]"
