"""Chat templates: a small sandboxed template language compiled to Python closures.

Text outside tags is copied. ``{{ value }}`` prints a value; ``{% for m in messages %}`` with
``{% endfor %}``, ``{% if test %}`` with ``{% elif test %}``, ``{% else %}`` and ``{% endif %}``
work as in common template languages; ``{% generation %}`` with ``{% endgeneration %}`` marks what
a model learns to write. Values are names, fields of a message (``m.role``), ``'strings'``, ``+``,
``==``, ``!=``, ``and``, ``or``, ``not``, parentheses and the filter ``| escape``. Nothing else can
be named, so a template reaches no Python object. A template is parsed into a syntax tree, constant
parts are folded, and each node becomes one closure.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks each turn with its role; only an assistant's own words are learnt.
TURNS = ("{% for m in messages %}"
         "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}</s>"
         "{% else %}[INST]{{ m.role | escape }}[TEXT]{{ m.text | escape }}[/INST]{% endif %}"
         "{% endfor %}")
CONTROLS = ("</s>", "[INST]", "[TEXT]", "[/INST]")


class TemplateError(ValueError):
    """A template that cannot be compiled."""


class Node(NamedTuple):
    kind: str
    parts: tuple


_tags = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.DOTALL)
_lexemes = re.compile(r"\s*(?:('(?:[^'\\]|\\.)*')|([A-Za-z_][A-Za-z_0-9]*)|(==|!=|[().|+]))")


class _Expression:
    """A recursive-descent parser of one expression."""

    def __init__(self, source: str):
        self.lexemes, at, source = [], 0, source.strip()
        while at < len(source):
            match = _lexemes.match(source, at)
            if not match:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.lexemes.append(match[0].strip())
            at = match.end()

    def take(self, *wanted: str) -> str | None:
        if self.lexemes and (not wanted or self.lexemes[0] in wanted):
            return self.lexemes.pop(0)
        return None

    def whole(self) -> Node:
        node = self.either()
        if self.lexemes:
            raise TemplateError(f"unexpected {self.lexemes[0]!r}")
        return node

    def either(self) -> Node:
        node = self.both()
        while self.take("or"):
            node = Node("or", (node, self.both()))
        return node

    def both(self) -> Node:
        node = self.negated()
        while self.take("and"):
            node = Node("and", (node, self.negated()))
        return node

    def negated(self) -> Node:
        return Node("not", (self.negated(),)) if self.take("not") else self.compared()

    def compared(self) -> Node:
        node = self.added()
        while sign := self.take("==", "!="):
            node = Node(sign, (node, self.added()))
        return node

    def added(self) -> Node:
        node = self.filtered()
        while self.take("+"):
            node = Node("+", (node, self.filtered()))
        return node

    def filtered(self) -> Node:
        node = self.single()
        while self.take("|"):
            if not self.take("escape"):
                raise TemplateError("the only filter is escape")
            node = Node("escape", (node,))
        return node

    def single(self) -> Node:
        lexeme = self.take()
        if lexeme == "(":
            node = self.either()
            if not self.take(")"):
                raise TemplateError("missing )")
            return node
        if lexeme and lexeme[0] == "'":
            return Node("text", (re.sub(r"\\(.)", r"\1", lexeme[1:-1], flags=re.DOTALL),))
        if lexeme and re.match(r"[A-Za-z_]", lexeme):
            return Node("field", (lexeme, self.take())) if self.take(".") else Node("name", (lexeme,))
        raise TemplateError(f"expected a value, found {lexeme!r}")


def parse(template: str) -> Node:
    """The syntax tree of a template."""
    pieces, at = [], 0
    for match in _tags.finditer(template):
        pieces += [("text", template[at:match.start()]),
                   ("print", match[1]) if match[1] is not None else ("tag", match[2].strip())]
        at = match.end()
    pieces = [p for p in (*pieces, ("text", template[at:])) if p != ("text", "")]

    def block(*ends: str) -> tuple[Node, str]:
        nodes = []
        while pieces:
            kind, body = pieces.pop(0)
            if kind != "tag":
                nodes.append(Node("text", (body,)) if kind == "text" else _Expression(body).whole())
                continue
            word, _, rest = body.partition(" ")
            if word in ends:
                return Node("all", tuple(nodes)), body
            if word == "generation":
                nodes.append(Node("learn", (block("endgeneration")[0],)))
            elif word == "for" and (loop := re.fullmatch(r"(\w+)\s+in\s+(\w+)", rest.strip())):
                nodes.append(Node("for", (loop[1], loop[2], block("endfor")[0])))
            elif word == "if":
                nodes.append(choice(rest))
            else:
                raise TemplateError(f"unexpected tag {body!r}")
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return Node("all", tuple(nodes)), ""

    def choice(test: str) -> Node:
        then, end = block("elif", "else", "endif")
        other = Node("all", ())
        if end.startswith("elif"):
            other = choice(end[4:])
        elif end == "else":
            other = block("endif")[0]
        return Node("if", (_Expression(test).whole(), then, other))

    return block()[0]


class Escapes:
    """Reversible escaping of control strings.

    A backslash is put after the first character of a control string, and one more where there are
    some already, so the strings themselves never occur in an escaped text.
    """

    def __init__(self, controls: tuple[str, ...]):
        self._add = re.compile("|".join(rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in controls))
        self._drop = re.compile("|".join(rf"(?<={re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in controls))

    def add(self, text: str) -> str:
        return self._add.sub(lambda m: m[0] + "\\", text)

    def drop(self, text: str) -> str:
        return self._drop.sub("", text)


def fold_constants(node: Node, escape: Callable[[str], str]) -> Node:
    """Replace what does not depend on the conversation by its text."""
    parts = tuple(fold_constants(p, escape) if isinstance(p, Node) else p for p in node.parts)
    fixed = all(isinstance(p, Node) and p.kind in ("text", "truth") for p in parts)
    values = [p.parts[0] for p in parts] if fixed else []
    if node.kind in ("==", "!=") and fixed:
        return Node("truth", ((values[0] == values[1]) == (node.kind == "=="),))
    if node.kind == "not" and fixed:
        return Node("truth", (not values[0],))
    if node.kind in ("and", "or") and parts[0].kind in ("text", "truth"):
        return parts[1] if bool(parts[0].parts[0]) == (node.kind == "and") else parts[0]
    if node.kind == "+" and fixed:
        return Node("text", ("".join(map(_text, values)),))
    if node.kind == "escape" and fixed:
        return Node("text", (escape(_text(values[0])),))
    if node.kind == "if" and parts[0].kind in ("text", "truth"):
        return parts[1] if parts[0].parts[0] else parts[2]
    if node.kind == "all":
        merged = []
        for part in (x for p in parts for x in (p.parts if p.kind == "all" else (p,))):
            if part.kind == "text" and merged and merged[-1].kind == "text":
                merged[-1] = Node("text", (merged[-1].parts[0] + part.parts[0],))
            else:
                merged.append(part)
        return merged[0] if len(merged) == 1 else Node("all", tuple(merged))
    return Node(node.kind, parts)


def _text(value) -> str:
    return value if isinstance(value, str) else "" if value is None else str(value)


class Output:
    """Rendered text and the spans of it that a model learns."""

    def __init__(self):
        self.pieces, self.length, self.learnt = [], 0, []

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


def _value(node: Node, escape) -> Callable[[dict], object]:
    if node.kind in ("text", "truth"):
        return lambda scope, value=node.parts[0]: value
    if node.kind == "name":
        return lambda scope, name=node.parts[0]: scope.get(name)
    if node.kind == "field":
        owner, field = node.parts
        return lambda scope: item.get(field) if isinstance(item := scope.get(owner), dict) else None
    inner = [_value(p, escape) for p in node.parts]
    first, second = inner[0], inner[-1]
    return {"==": lambda s: first(s) == second(s), "!=": lambda s: first(s) != second(s),
            "and": lambda s: first(s) and second(s), "or": lambda s: first(s) or second(s),
            "not": lambda s: not first(s), "+": lambda s: _text(first(s)) + _text(second(s)),
            "escape": lambda s: escape(_text(first(s)))}[node.kind]


def _writer(node: Node, escape) -> Callable[[dict, Output], None]:
    if node.kind == "all":
        steps = [_writer(p, escape) for p in node.parts]

        def run(scope, out):
            for step in steps:
                step(scope, out)
    elif node.kind == "for":
        item, many, body = node.parts[0], node.parts[1], _writer(node.parts[2], escape)

        def run(scope, out):
            for value in scope.get(many) or ():
                body({**scope, item: value}, out)
    elif node.kind == "if":
        test, then, other = _value(node.parts[0], escape), *(_writer(p, escape) for p in node.parts[1:])

        def run(scope, out):
            (then if test(scope) else other)(scope, out)
    elif node.kind == "learn":
        body = _writer(node.parts[0], escape)

        def run(scope, out):
            start = out.length
            body(scope, out)
            out.learnt.append((start, out.length))
    else:
        value = _value(node, escape)

        def run(scope, out):
            out.write(_text(value(scope)))
    return run


def compile_template(template: str = TURNS, controls: tuple[str, ...] = CONTROLS
                     ) -> Callable[[list[dict]], tuple[str, list[tuple[int, int]]]]:
    """A function from messages (``role``, ``text``) to formatted text and learnt spans."""
    escape = Escapes(controls).add
    write = _writer(fold_constants(parse(template), escape), escape)

    def render(messages: list[dict]) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        write({"messages": messages}, out)
        return "".join(out.pieces), out.learnt
    return render


def format_conversations(turns: DataFrame, template: str = TURNS,
                         controls: tuple[str, ...] = CONTROLS) -> DataFrame:
    """Render every conversation of a table of turns (``conv_id``, ``turn``, ``role``, ``text``).

    Turns are put in order of ``turn``, then role and text; repeated rows stay. A null role or text
    counts as empty. Returns ``conv_id``, ``formatted`` and ``learnt``, the code-point spans (start,
    end) of what a model learns. A conversation is one row of the result and so must fit in one.
    """
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        formatted = compile_template(template, controls)
        for batch in batches:
            done = [formatted(m) for m in batch["messages"].to_pylist()]
            yield pa.record_batch({
                "conv_id": batch["conv_id"], "formatted": pa.array([t for t, _ in done], pa.string()),
                "learnt": pa.array([[{"start": a, "end": b} for a, b in spans] for _, spans in done],
                                   pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))})
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                       F.coalesce("text", F.lit("")).alias("text"))
    kind = turns.schema["conv_id"].dataType.simpleString()
    return (turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(message)).alias("messages"))
            .mapInArrow(render, f"conv_id {kind}, formatted string, learnt array<struct<start:long,end:long>>"))


_turn = re.compile(r"\[INST\](.*?)\[TEXT\](.*?)\[/INST\]|(.*?)</s>", re.DOTALL)


def read_turns(formatted: str, controls: tuple[str, ...] = CONTROLS) -> list[tuple[str, str]]:
    """The (role, text) turns of a conversation that the template ``TURNS`` has formatted."""
    drop, turns, at = Escapes(controls).drop, [], 0
    while at < len(formatted):
        match = _turn.match(formatted, at)
        if not match:
            raise ValueError(f"no turn at {at}")
        turns.append(("assistant", drop(match[3])) if match[3] is not None else (drop(match[1]), drop(match[2])))
        at = match.end()
    return turns
