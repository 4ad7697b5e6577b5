"""Chat formatting with compiled templates.

A template is text with ``{{ expression }}`` and the tags ``{% for x in xs %}``,
``{% if %}``/``{% elif %}``/``{% else %}`` and ``{% generation %}``, each closed by its
``end...`` tag. The last marks what a model learns to produce. Expressions have
strings, numbers, names, fields (``message.role``), comparisons, ``and or not``, ``+``
and filters. There are no calls and no attributes of Python objects: a template
reads the values it is given and nothing else.

The source is parsed into a tree, constants are folded, and the tree becomes one
Python closure per node, so rendering interprets nothing.

The filter ``escape`` keeps texts from passing for control strings: ``<|`` becomes
``<\\|``, one more backslash where there are some already, and ``unescape`` turns
that back. ``header`` also keeps a value on one line.

Defined results: null roles and texts count as empty; rows of a conversation that
repeat are turns of their own; turns sort by number, then role, then text; rows
with a null conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURNS = ("{% for message in messages %}<|im_start|>{{ message.role | header }}\n"
         "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
         "{% else %}{{ message.text | escape }}{% endif %}<|im_end|>\n{% endfor %}")


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def header(text: str) -> str:
    return escape(text.replace("\\", "\\\\").replace("\n", "\\n"))


def unheader(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


FILTERS: dict[str, Callable[[Any], Any]] = {
    "escape": escape, "header": header, "trim": lambda x: x.strip(), "upper": lambda x: x.upper(),
    "lower": lambda x: x.lower(), "length": len,
}


class TemplateError(ValueError):
    """A template that does not follow the language."""


class Node(NamedTuple):
    """A syntax tree node: what it is, its own value, and the nodes below it."""

    kind: str
    value: Any = None
    parts: tuple = ()


class Output:
    """Rendered text with the character ranges of its generated parts."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.length = 0
        self.generated: list[tuple[int, int]] = []

    def add(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


# --- parsing -----------------------------------------------------------------

TOKEN = re.compile(r"""\s*(?:(?P<string>'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|(?P<number>\d+)"""
                   r"""|(?P<name>[A-Za-z_]\w*)|(?P<sign>==|!=|[|.+()]))""")
WORDS = {"and", "or", "not", "in"}
ESCAPES = {"n": "\n", "t": "\t"}


class _Expression:
    """A recursive-descent parser for one expression, weakest binding first."""

    def __init__(self, source: str):
        self.tokens, at, source = [], 0, source.rstrip()
        while at < len(source):
            found = TOKEN.match(source, at)
            if not found:
                raise TemplateError(f"cannot read {source[at:]!r}")
            self.tokens.append((found.lastgroup, found[found.lastgroup]))
            at = found.end()
        self.at = 0

    def take(self, *values: str) -> str | None:
        if self.at < len(self.tokens) and self.tokens[self.at][0] != "string" and self.tokens[self.at][1] in values:
            self.at += 1
            return self.tokens[self.at - 1][1]
        return None

    def next(self, kind: str | None = None) -> tuple[str, str]:
        if self.at >= len(self.tokens) or kind and self.tokens[self.at][0] != kind:
            raise TemplateError(f"expected {kind or 'a value'}")
        self.at += 1
        return self.tokens[self.at - 1]

    def whole(self) -> Node:
        node = self.either()
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r}")
        return node

    def either(self) -> Node:
        node = self.both()
        while self.take("or"):
            node = Node("or", None, (node, self.both()))
        return node

    def both(self) -> Node:
        node = self.inverse()
        while self.take("and"):
            node = Node("and", None, (node, self.inverse()))
        return node

    def inverse(self) -> Node:
        return Node("not", None, (self.inverse(),)) if self.take("not") else self.comparison()

    def comparison(self) -> Node:
        node = self.sum()
        while sign := self.take("==", "!="):
            node = Node(sign, None, (node, self.sum()))
        return node

    def sum(self) -> Node:
        node = self.filtered()
        while self.take("+"):
            node = Node("+", None, (node, self.filtered()))
        return node

    def filtered(self) -> Node:
        node = self.value()
        while sign := self.take("|", "."):
            name = self.next("name")[1]
            if sign == "|" and name not in FILTERS:
                raise TemplateError(f"no filter {name!r}")
            node = Node("filter" if sign == "|" else "field", name, (node,))
        return node

    def value(self) -> Node:
        if self.take("("):
            node = self.either()
            if not self.take(")"):
                raise TemplateError("expected )")
            return node
        kind, text = self.next()
        if kind == "string":
            return Node("constant", re.sub(r"\\(.)", lambda m: ESCAPES.get(m[1], m[1]), text[1:-1]))
        if kind == "number":
            return Node("constant", int(text))
        if kind == "name" and text not in WORDS:
            return Node("name", text)
        raise TemplateError(f"unexpected {text!r}")


def parse(source: str) -> Node:
    """The syntax tree of a template."""
    parts = re.split(r"(\{\{.*?\}\}|\{%.*?%\})", source, flags=re.S)
    at = 0

    def block(*ends: str) -> tuple[Node, str]:
        nonlocal at
        nodes = []
        while at < len(parts):
            part, at = parts[at], at + 1
            if part.startswith("{{"):
                nodes.append(Node("print", None, (_Expression(part[2:-2]).whole(),)))
            elif part.startswith("{%"):
                tag, _, rest = part[2:-2].strip().partition(" ")
                if tag in ends:
                    return Node("block", None, tuple(nodes)), f"{tag} {rest}"
                nodes.append(statement(tag, rest))
            elif part:
                nodes.append(Node("text", part))
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return Node("block", None, tuple(nodes)), ""

    def statement(tag: str, rest: str) -> Node:
        if tag == "generation":
            return Node("generation", None, (block("endgeneration")[0],))
        if tag == "for" and (named := re.fullmatch(r"(\w+) +in +(.+)", rest.strip(), re.S)):
            return Node("for", named[1], (_Expression(named[2]).whole(), block("endfor")[0]))
        if tag == "if":
            body, end = block("elif", "else", "endif")
            if end.startswith("elif"):
                other = Node("block", None, (statement("if", end[5:]),))
            else:
                other = block("endif")[0] if end.startswith("else") else Node("block")
            return Node("if", None, (_Expression(rest).whole(), body, other))
        raise TemplateError(f"unknown tag {tag!r}")

    return block()[0]


# --- folding and compiling -----------------------------------------------------

OPERATIONS: dict[str, Callable] = {
    "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "+": lambda a, b: a + b, "not": lambda a: not a,
    "and": lambda a, b: a and b, "or": lambda a, b: a or b,
}


def fold(node: Node) -> Node:
    """Work out what is constant, drop branches never taken, and join neighbouring text."""
    parts = tuple(fold(p) for p in node.parts)
    fixed = bool(parts) and all(p.kind == "constant" for p in parts)
    if node.kind in OPERATIONS and fixed:
        return Node("constant", OPERATIONS[node.kind](*[p.value for p in parts]))
    if node.kind == "filter" and fixed:
        return Node("constant", FILTERS[node.value](parts[0].value))
    if node.kind == "print" and fixed:
        return Node("text", str(parts[0].value))
    if node.kind == "if" and parts[0].kind == "constant":
        return parts[1] if parts[0].value else parts[2]
    if node.kind == "block":
        joined: list[Node] = []
        for part in (q for p in parts for q in (p.parts if p.kind == "block" else (p,))):
            if part.kind == "text" and joined and joined[-1].kind == "text":
                part = Node("text", joined.pop().value + part.value)
            joined.append(part)
        parts = tuple(joined)
    return node._replace(parts=parts)


def _value(node: Node) -> Callable[[dict], Any]:
    below = [_value(p) for p in node.parts]
    if node.kind == "constant":
        return lambda names: node.value
    if node.kind == "name":
        return lambda names: names.get(node.value)
    if node.kind == "field":
        return lambda names: (below[0](names) or {}).get(node.value)
    if node.kind == "filter":
        apply = FILTERS[node.value]
        return lambda names: apply(below[0](names))
    if node.kind in ("and", "or"):
        first, second = below
        return (lambda names: first(names) and second(names)) if node.kind == "and" else (
            lambda names: first(names) or second(names))
    operation = OPERATIONS[node.kind]
    return lambda names: operation(*[b(names) for b in below])


def _writer(node: Node) -> Callable[[dict, Output], None]:
    if node.kind == "text":
        return lambda names, out: out.add(node.value)
    if node.kind == "print":
        value = _value(node.parts[0])
        return lambda names, out: out.add(str(value(names)))
    if node.kind == "block":
        steps = [_writer(p) for p in node.parts]

        def write_all(names: dict, out: Output) -> None:
            for step in steps:
                step(names, out)
        return write_all
    if node.kind == "generation":
        body = _writer(node.parts[0])

        def write_marked(names: dict, out: Output) -> None:
            begin = out.length
            body(names, out)
            out.generated.append((begin, out.length))
        return write_marked
    if node.kind == "if":
        test, then, other = _value(node.parts[0]), _writer(node.parts[1]), _writer(node.parts[2])
        return lambda names, out: (then if test(names) else other)(names, out)
    items, body = _value(node.parts[0]), _writer(node.parts[1])

    def write_each(names: dict, out: Output) -> None:
        rows = items(names) or ()
        for i, item in enumerate(rows):
            loop = {"index": i + 1, "first": i == 0, "last": i == len(rows) - 1}
            body({**names, node.value: item, "loop": loop}, out)
    return write_each


def compile_template(source: str) -> Callable[[dict], tuple[str, list[tuple[int, int]]]]:
    """A function from the template's values to the text and the ranges of its generated parts."""
    write = _writer(fold(parse(source)))

    def render(values: dict) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        write(values, out)
        return "".join(out.pieces), out.generated

    return render


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a text that the template TURNS wrote."""
    return [(unheader(role), unescape(text)) for role, text in
            re.findall(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", formatted, re.S)]


def format_conversations(turns: DataFrame, template: str = TURNS, conv_id: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its id, n_turns, the formatted text, and the ranges a model learns from."""
    compile_template(template)  # a wrong template fails here, not in a task

    def formatted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        render = compile_template(template)
        for batch in batches:
            done = [render({"messages": [{"role": m["role"], "text": m["text"]} for m in messages]})
                    for messages in batch["messages"]]
            yield pd.DataFrame({"conv_id": batch["conv_id"], "n_turns": batch["n_turns"],
                                "formatted": [d[0] for d in done],
                                "generated": [[{"start": a, "end": b} for a, b in d[1]] for d in done]})

    message = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    grouped = turns.groupBy(F.col(conv_id).alias("conv_id")).agg(F.sort_array(F.collect_list(message)).alias("messages"))
    grouped = grouped.select("conv_id", F.size("messages").cast("long").alias("n_turns"), "messages")
    kind = grouped.schema["conv_id"].dataType.simpleString()
    return grouped.mapInPandas(formatted, f"conv_id {kind}, n_turns long, formatted string, "
                                          "generated array<struct<start:long,end:long>>")


def formatting_digest(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: turns and learned text, as lengths and SHA-256 digests."""
    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch["formatted"], batch["generated"]):
                turns = read_turns(text)
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                learned = "".join(unescape(text[r["start"]:r["end"]]) for r in ranges)
                rows.append((len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learned),
                             hashlib.sha256(learned.encode()).hexdigest(), len(text)))
            out = pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
            out.insert(0, "conv_id", batch["conv_id"].to_numpy())
            yield out

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInPandas(digests, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                          "loss_sha256 string, formatted_chars long")
