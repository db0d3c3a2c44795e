"""A small template language for chat formats, compiled to Python closures.

``{{ expression }}`` writes a value, ``{% for m in messages %}``, ``{% if %}``, ``{% elif %}``
and ``{% else %}`` work as usual, and ``{% generation %}`` marks what a model should learn to
write. Expressions know strings, names with dots, ``==``, ``!=``, ``+``, ``and``, ``or``,
``not``, brackets and filters given by the caller. Nothing else can be reached from a
template: names lead only into the values passed in, and only dictionaries have attributes.

Source text becomes a tree of tuples, constant parts are folded, and each node becomes a
generator function over the variables. Output comes piece by piece, so that loops can run
over streams of any length.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

_MARKS = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKENS = re.compile(r"""\s*(?:("(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*')|([A-Za-z_]\w*(?:\.\w+)*)|(==|!=|[+()|]))""")
_ESCAPES = {"n": "\n", "t": "\t"}
_WORDS = {"and", "or", "not"}


class TemplateError(ValueError):
    """The template's source is not valid."""


class _Expression:
    """Recursive descent over the tokens of one expression."""

    def __init__(self, source: str):
        self.tokens, at = [], 0
        source = source.rstrip()
        while at < len(source):
            if not (found := _TOKENS.match(source, at)):
                raise TemplateError(f"cannot read {source[at:]!r}")
            text, name, sign = found.groups()
            self.tokens.append(("text", re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), text[1:-1], flags=re.S)) if text else ("sign", name) if name in _WORDS else ("name", name) if name else ("sign", sign))
            at = found.end()

    def parse(self) -> tuple:
        tree = self._either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0][1]!r}")
        return tree

    def _take(self, *signs: str) -> str | None:
        return self.tokens.pop(0)[1] if self.tokens and self.tokens[0] in [("sign", s) for s in signs] else None

    def _chain(self, part: Callable[[], tuple], *signs: str) -> tuple:
        tree = part()
        while sign := self._take(*signs):
            tree = (sign, tree, part())
        return tree

    def _either(self) -> tuple:
        return self._chain(self._both, "or")

    def _both(self) -> tuple:
        return self._chain(self._negated, "and")

    def _negated(self) -> tuple:
        return ("not", self._negated()) if self._take("not") else self._chain(self._sum, "==", "!=")

    def _sum(self) -> tuple:
        return self._chain(self._filtered, "+")

    def _filtered(self) -> tuple:
        if self._take("("):
            tree = self._either()
            if not self._take(")"):
                raise TemplateError("a bracket is not closed")
        elif self.tokens and self.tokens[0][0] != "sign":
            tree = self.tokens.pop(0)
        else:
            raise TemplateError("a value is missing")
        while self._take("|"):
            if not self.tokens or self.tokens[0][0] != "name":
                raise TemplateError("a filter's name is missing")
            tree = ("filter", tree, self.tokens.pop(0)[1])
        return tree


def parse(source: str) -> list[tuple]:
    """The tree of a template: a list of nodes."""
    parts, at = [], 0
    for mark in _MARKS.finditer(source):
        parts += [("text", source[at : mark.start()]), ("write", mark[1]) if mark[1] is not None else ("do", mark[2].strip())]
        at = mark.end()
    parts.append(("text", source[at:]))

    def block(*ends: str) -> tuple[list[tuple], str]:
        nodes = []
        while parts:
            kind, body = parts.pop(0)
            word, _, rest = body.partition(" ") if kind == "do" else ("", "", "")
            if kind == "text":
                nodes.append(("write", ("text", body)))
            elif kind == "write":
                nodes.append(("write", _Expression(body).parse()))
            elif word in ends:
                return nodes, body
            elif word == "for" and (loop := re.fullmatch(r"(\w+)\s+in\s+(.+)", rest.strip())):
                nodes.append(("for", loop[1], _Expression(loop[2]).parse(), block("endfor")[0]))
            elif word == "if":
                nodes.append(branch(rest))
            elif word == "generation":
                nodes.append(("generation", block("endgeneration")[0]))
            else:
                raise TemplateError(f"unexpected {{% {body} %}}")
        if ends:
            raise TemplateError(f"{ends[0]} is missing")
        return nodes, ""

    def branch(condition: str) -> tuple:
        then, end = block("endif", "else", "elif")
        other = [] if end == "endif" else block("endif")[0] if end == "else" else [branch(end.partition(" ")[2])]
        return ("if", _Expression(condition).parse(), then, other)

    return block()[0]


def _value(tree: tuple, filters: dict[str, Callable[[str], str]]) -> tuple[bool, object]:
    """Whether an expression is constant, and its value, or else its function of the variables."""
    kind, *rest = tree
    if kind == "text":
        return True, rest[0]
    if kind == "name":
        first, *path = rest[0].split(".")

        def look(names):
            value = names.get(first, "")
            for key in path:
                value = value.get(key, "") if isinstance(value, dict) else ""
            return "" if value is None else value

        return False, look
    if kind == "filter" and rest[1] not in filters:
        raise TemplateError(f"unknown filter {rest[1]!r}")
    parts = [_value(part, filters) for part in (rest[:1] if kind in ("filter", "not") else rest)]
    calls = [(lambda names, v=v: v) if fixed else v for fixed, v in parts]
    a, b = calls[0], calls[-1]
    call = {
        "filter": lambda names: filters[rest[1]](str(a(names))),
        "not": lambda names: not a(names),
        "and": lambda names: a(names) and b(names),
        "or": lambda names: a(names) or b(names),
        "==": lambda names: a(names) == b(names),
        "!=": lambda names: a(names) != b(names),
        "+": lambda names: str(a(names)) + str(b(names)),
    }[kind]
    return (True, call({})) if all(fixed for fixed, _ in parts) else (False, call)


def _fold(nodes: list[tuple], filters: dict) -> list[tuple]:
    """Work out constant values and conditions, and join neighbouring texts."""
    folded: list[tuple] = []
    for kind, *rest in nodes:
        if kind == "write":
            fixed, value = _value(rest[0], filters)
            new = [("text", str(value))] if fixed else [("call", value)]
        elif kind == "if":
            fixed, value = _value(rest[0], filters)
            then, other = _fold(rest[1], filters), _fold(rest[2], filters)
            new = (then if value else other) if fixed else [("if", value, then, other)]
        elif kind == "for":
            new = [("for", rest[0], _value(rest[1], filters)[1], _fold(rest[2], filters))]
        else:
            new = [("generation", _fold(rest[0], filters))]
        for node in new:
            if node[0] == "text" and folded and folded[-1][0] == "text":
                folded[-1] = ("text", folded[-1][1] + node[1])
            elif node != ("text", ""):
                folded.append(node)
    return folded


Piece = tuple[str, bool]


def _closure(nodes: list[tuple], learned: bool = False) -> Callable[[dict], Iterator[Piece]]:
    def one(kind, *rest):
        if kind == "text":
            return lambda names: iter(((rest[0], learned),))
        if kind == "call":
            return lambda names: iter(((str(rest[0](names)), learned),))
        if kind == "generation":
            return _closure(rest[0], True)
        if kind == "if":
            then, other = _closure(rest[1], learned), _closure(rest[2], learned)
            return lambda names: then(names) if rest[0](names) else other(names)
        body = _closure(rest[2], learned)

        def loop(names):
            for item in rest[1](names):
                yield from body({**names, rest[0]: item})

        return loop

    steps = [one(*node) for node in nodes]

    def run(names):
        for step in steps:
            yield from step(names)

    return run


def compile_template(source: str, filters: dict[str, Callable[[str], str]]) -> Callable[[Iterable[dict]], Iterator[Piece]]:
    """A function from messages to pieces of text, each with whether it is to be learned."""
    run = _closure(_fold(parse(source), filters))
    return lambda messages: run({"messages": messages})
