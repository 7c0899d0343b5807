"""Parser for search queries: quoted phrases, AND, OR and parentheses. AND has higher precedence.

A query compiles to a flat list of phrases, each with one jump target for a match and one for a
miss. Because the result is plain data, Spark can store thousands of queries in one table and
evaluate them all with a single expression, regardless of nesting depth.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

ACCEPT, REJECT = -1, -2

# A quote closes a phrase only before an operator or the end of input, so names can contain quotes.
_TOKEN_PATTERN = re.compile(
    r'\s*(?:"(?P<phrase>(?:[^"]|"(?! ))*?)"(?=[\s)]*(?:\Z|AND\b|OR\b))|(?P<symbol>AND|OR|[()]))'
)


class Step(NamedTuple):
    """A phrase and its jump targets. `clause` indexes the top-level AND operands, all required."""

    text: str
    clause: int
    if_found: int
    if_missing: int


class _Node(NamedTuple):
    """An AST node: an operator with operands, or a phrase. `first` is its first phrase's index."""

    text: str
    first: int
    operands: tuple["_Node", ...] = ()


def compile_search(query: str) -> list[Step]:
    """Compile a query into steps (none if it is blank). Raise `ValueError` if it is malformed."""
    if not (query := query.strip()):
        return []
    tokens = list(_tokenize(query))[::-1]
    tree = _parse(tokens, "OR")
    if tree is None or tokens:
        raise ValueError(f"misplaced operator or parenthesis in the search {query!r}")
    clauses = tree.operands if tree.operands and tree.text == "AND" else (tree,)
    next_targets = [*(clause.first for clause in clauses[1:]), ACCEPT]
    return [
        Step(text, clause_index, *targets)
        for clause_index, clause in enumerate(clauses)
        for text, *targets in _iter_jump_targets(
            clause, next_targets[clause_index], REJECT
        )
    ]


def _tokenize(query: str) -> Iterator[_Node | str]:
    offset = n_phrases = 0
    while offset < len(query):
        if not (token := _TOKEN_PATTERN.match(query, offset)):
            raise ValueError(
                f"expected quoted phrases joined by AND or OR at {query[offset:]!r}"
            )
        yield token["symbol"] or _Node(token["phrase"], n_phrases)
        offset = token.end()
        n_phrases = n_phrases + (not token["symbol"])


def _parse(tokens: list, operator: str) -> _Node | None:
    """Parse operands joined by `operator` from the `tokens` stack. Return None if malformed."""
    operands = []
    while not operands or _consume_symbol(tokens, operator):
        operands.append(
            _parse(tokens, "AND") if operator == "OR" else _parse_operand(tokens)
        )
        if operands[-1] is None:
            return None
    return (
        _Node(operator, operands[0].first, tuple(operands))
        if operands[1:]
        else operands[0]
    )


def _parse_operand(tokens: list) -> _Node | None:
    if _consume_symbol(tokens, "("):
        subtree = _parse(tokens, "OR")
        return subtree if _consume_symbol(tokens, ")") else None
    return tokens.pop() if tokens and isinstance(tokens[-1], _Node) else None


def _consume_symbol(tokens: list, symbol: str) -> bool:
    return tokens[-1:] == [symbol] and bool(tokens.pop())


def _iter_jump_targets(
    node: _Node, if_true: int, if_false: int
) -> Iterator[tuple[str, int, int]]:
    """Yield each phrase under `node` with its true and false short-circuit jump targets."""
    if not node.operands:
        yield node.text, if_true, if_false
        return
    for operand, successor in zip(node.operands, node.operands[1:], strict=False):
        targets = (
            (successor.first, if_false)
            if node.text == "AND"
            else (if_true, successor.first)
        )
        yield from _iter_jump_targets(operand, *targets)
    yield from _iter_jump_targets(node.operands[-1], if_true, if_false)
