"""Reference implementations of the queries in plain DuckDB SQL, without the optimisations that make them scale.

Each file defines one relation, named after the file, in terms of the input tables and other relations. The name
similarity relations compare nearly all pairs, so they are only suitable for samples of a few thousand names.
"""

import functools
import re
from graphlib import TopologicalSorter
from importlib import resources


@functools.cache
def definitions() -> dict[str, str]:
    """Return the SQL definition of each relation, keyed by name."""
    files = (
        file
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def resolve_dependencies(name: str) -> list[str]:
    """Return a relation's transitive dependencies in topological order, ending with the relation itself."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        if current not in dependencies:
            dependencies[current] = _find_referenced_relations(definitions()[current])
            pending += dependencies[current]
    return list(TopologicalSorter(dependencies).static_order())


def build_relation_sql(name: str) -> str:
    """Build a self-contained SQL statement for a relation."""
    return build_query_sql(f"SELECT * FROM {name}")


def build_query_sql(query: str) -> str:
    """Build a self-contained SQL statement for `query`, defining the relations it depends on as CTEs."""
    relations = dict.fromkeys(
        relation
        for name in _find_referenced_relations(query)
        for relation in resolve_dependencies(name)
    )
    ctes = ",\n".join(
        f"{relation} AS MATERIALIZED (\n{definitions()[relation]})"
        for relation in relations
    )
    return f"WITH {ctes}\nSELECT * FROM ({query})"


def _find_referenced_relations(query: str) -> list[str]:
    return [
        name
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query)
        if name in definitions()
    ]
