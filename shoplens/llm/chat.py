"""Chat formatting with a small sandboxed template language.

A template is text with ``{{ expression }}``, ``{% for x in y %}``, ``{% if %}``,
``{% elif %}``, ``{% else %}``, and ``{% generation %}`` around what a model
should learn to write. Expressions know names, fields, strings, ``==``, ``!=``,
``+``, ``not``, ``and``, ``or``, parentheses and the filter ``| escape``; nothing
else is reachable. A template is parsed into a syntax tree, constant parts are
folded, and the tree becomes Python closures that yield the conversation piece
by piece, so a conversation of any length needs memory for one turn only.

Null roles and texts are empty. Rows are turns; repeated rows are repeated
turns, equal turn numbers are ordered by role and text, null ones come first.
Rows with a null conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks every turn with its role; assistant texts are what a model learns.
TEMPLATE = ("{% for turn in messages %}<|{{ turn.role | escape }}|>\n"
            "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
            "{% else %}{{ turn.text | escape }}{% endif %}</s>\n{% endfor %}")

# First characters and rests of control strings; a backslash between them makes ordinary text of them.
_REST = r"(?=/?s>|\||>|/?INST\])"
_CONTROL = re.compile(r"([<\[|]\\*)" + _REST)
_ESCAPED = re.compile(r"([<\[|]\\*)\\" + _REST)

Piece = tuple[str, bool]
Render = Callable[[dict[str, Any], bool], Iterator[Piece]]


def escape(text: str) -> str:
    """Make control strings ordinary text by a backslash after their first character."""
    return _CONTROL.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"\1", text)


class TemplateError(ValueError):
    """The template does not follow the language."""


_WORD = re.compile(r"\s*(?:('[^']*'|\"[^\"]*\")|([A-Za-z_]\w*)|(==|!=|[+.|()]))")


def _expression(source: str) -> tuple:
    """Syntax tree of an expression, constants folded."""
    words, at = [], 0
    while source[at:].strip():
        if not (m := _WORD.match(source, at)):
            raise TemplateError(f"unexpected {source[at:]!r}")
        words.append(m[0].strip())
        at = m.end()
    words.append("")

    def take(*wanted: str) -> str:
        return words.pop(0) if words[0] in wanted else ""

    def value() -> tuple:
        word = words.pop(0)
        if word == "(":
            node = either()
            if not take(")"):
                raise TemplateError(f"missing ) in {source!r}")
        elif word[:1] in ("'", '"') and word:
            node = ("text", word[1:-1])
        elif word.isidentifier():
            node = ("name", word)
        else:
            raise TemplateError(f"unexpected {word!r} in {source!r}")
        while mark := take(".", "|"):
            name = words.pop(0)
            if not name.isidentifier() or name.startswith("_") or mark == "|" and name != "escape":
                raise TemplateError(f"unknown {mark}{name} in {source!r}")
            node = _fold(("field", node, name) if mark == "." else ("escape", node))
        return node

    def chain(below: Callable[[], tuple], *marks: str) -> tuple:
        node = below()
        while mark := take(*marks):
            node = _fold((mark, node, below()))
        return node

    def negated() -> tuple:
        return _fold(("not", negated())) if take("not") else chain(lambda: chain(value, "+"), "==", "!=")

    def either() -> tuple:
        return chain(lambda: chain(negated, "and"), "or")

    tree = either()
    if words != [""]:
        raise TemplateError(f"unexpected {words[0]!r} in {source!r}")
    return tree


_APPLY: dict[str, Callable] = {
    "+": lambda a, b: a + b, "==": lambda a, b: a == b, "!=": lambda a, b: a != b, "and": lambda a, b: a and b,
    "or": lambda a, b: a or b, "not": lambda a: not a, "escape": escape,
}


def _fold(node: tuple) -> tuple:
    """An operation on constants becomes its result."""
    if node[0] in _APPLY and all(x[0] == "text" for x in node[1:]):
        return ("text", _APPLY[node[0]](*(x[1] for x in node[1:])))
    return node


def _evaluator(node: tuple) -> Callable[[dict[str, Any]], Any]:
    kind = node[0]
    if kind == "text":
        return lambda scope: node[1]
    if kind == "name":
        return lambda scope: scope.get(node[1], "")
    parts = [_evaluator(x) for x in node[1:] if isinstance(x, tuple)]
    if kind == "field":
        return lambda scope: parts[0](scope).get(node[2], "")
    if len(parts) == 1:
        return lambda scope: _APPLY[kind](parts[0](scope))
    return lambda scope: _APPLY[kind](parts[0](scope), parts[1](scope))


def parse(template: str) -> list[tuple]:
    """Syntax tree of a template: a list of text, show, for, if and generation nodes."""
    tags = re.split(r"(\{\{.*?\}\}|\{%.*?%\})", template, flags=re.S)

    def body(*ends: str) -> tuple[list[tuple], str]:
        nodes: list[tuple] = []
        while tags:
            tag = tags.pop(0)
            if tag.startswith("{{"):
                tree = _expression(tag[2:-2])
                nodes.append(tree if tree[0] == "text" else ("show", tree))
            elif not tag.startswith("{%"):
                nodes.append(("text", tag))
            elif (word := tag[2:-2].split(None, 1) or [""])[0] in ends:
                return _joined(nodes), tag[2:-2].strip()
            elif word[0] == "for" and (m := re.fullmatch(r"(\w+)\s+in\s+(.+?)\s*", word[1], re.S)):
                nodes.append(("for", m[1], _expression(m[2]), body("endfor")[0]))
            elif word[0] == "generation":
                nodes.append(("generation", body("endgeneration")[0]))
            elif word[0] == "if":
                nodes += choice(word[1])
            else:
                raise TemplateError(f"unexpected {tag!r}")
        if ends:
            raise TemplateError(f"missing {ends[0]}")
        return _joined(nodes), ""

    def choice(condition: str) -> list[tuple]:
        test = _expression(condition)
        yes, end = body("elif", "else", "endif")
        no = choice(end[4:]) if end.startswith("elif") else body("endif")[0] if end == "else" else []
        return (yes if test[1] else no) if test[0] == "text" else [("if", test, yes, no)]

    return body()[0]


def _joined(nodes: list[tuple]) -> list[tuple]:
    """Neighbouring constant texts as one."""
    out: list[tuple] = []
    for node in nodes:
        if node[0] == "text" and out and out[-1][0] == "text":
            out[-1] = ("text", str(out[-1][1]) + str(node[1]))
        elif node != ("text", ""):
            out.append(node)
    return out


def _renderer(nodes: list[tuple]) -> Render:
    """A closure that yields each piece of text with whether it is to be learned."""
    def one(node: tuple) -> Render:
        kind = node[0]
        if kind == "text":
            return lambda scope, learned: iter([(str(node[1]), learned)])
        if kind == "generation":
            inner = _renderer(node[1])
            return lambda scope, learned: inner(scope, True)
        if kind == "show":
            shown = _evaluator(node[1])
            return lambda scope, learned: iter([(str(shown(scope)), learned)])
        if kind == "if":
            test, yes, no = _evaluator(node[1]), _renderer(node[2]), _renderer(node[3])
            return lambda scope, learned: (yes if test(scope) else no)(scope, learned)
        items, inner = _evaluator(node[2]), _renderer(node[3])
        return lambda scope, learned: (x for item in items(scope) for x in inner(scope | {node[1]: item}, learned))

    parts = [one(node) for node in nodes]
    return lambda scope, learned: (x for part in parts for x in part(scope, learned))


def compiled(template: str) -> Callable[[Iterable[dict[str, str]]], Iterator[Piece]]:
    """A function that renders messages (any iterable of role and text) as ``(text, learned)`` pieces."""
    render = _renderer(parse(template))
    return lambda messages: render({"messages": messages}, False)


def _runs(batches: Iterator[pd.DataFrame], key: str) -> Iterator[tuple[Any, Iterator[Any]]]:
    """Rows of sorted batches by key, as a lazy stream."""
    from itertools import groupby

    rows = (row for batch in batches for row in batch.itertuples(index=False))
    return groupby(rows, key=lambda row: getattr(row, key))


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Render conversations (``conv_id, turn, role, text`` rows) as ordered segments.

    ``conv_id, segment, text, learned``: a conversation's segments, joined in
    order, are its formatted text; ``learned`` marks what counts for the loss.
    A conversation's segments leave in order, in one partition. Turns are
    streamed in order, never gathered, so a conversation of any length fits.
    """
    parse(template)

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces, rows, size = compiled(template), [], 0
        for conv, turns_ in _runs(batches, "conv"):
            held, flag, segment = "", False, 0
            for text, learned in pieces({"role": t.role or "", "text": t.text or ""} for t in turns_):
                if held and (learned != flag or len(held) > 1 << 16 and not flag):
                    rows.append((conv, segment, held, flag))
                    size, segment, held = size + len(held), segment + 1, ""
                held, flag = held + text, learned
                if size > 1 << 22:
                    yield pd.DataFrame(rows, columns=["conv", "segment", "text", "learned"])
                    rows, size = [], 0
            rows.append((conv, segment, held, flag))
        if rows:
            yield pd.DataFrame(rows, columns=["conv", "segment", "text", "learned"])

    ordered = (turns.select(F.col("conv_id").cast("string").alias("conv"), "turn", "role", "text").repartition("conv")
               .sortWithinPartitions("conv", "turn", "role", "text").select("conv", "role", "text"))
    out = ordered.mapInPandas(render, "conv string, segment int, text string, learned boolean")
    return out.select(F.col("conv").cast("bigint").alias("conv_id"), "segment", "text", "learned")


_TURN = re.compile(r"<\|(.*?)\|>\n(.*?)</s>\n", re.S)


def read_back(segments: DataFrame) -> DataFrame:
    """Recover turns and learned text from segments rendered by the default template, as digests.

    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``.
    Needs each conversation's segments in order in one partition, as
    ``format_conversations`` leaves them.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for conv, parts in _runs(batches, "conv"):
            turns, loss, n, chars, size, rest = hashlib.sha256(), hashlib.sha256(), 0, 0, 0, ""
            for part in parts:
                size += len(part.text)
                if part.learned:
                    learned = unescape(part.text)
                    chars += len(learned)
                    loss.update(learned.encode("utf-8", "replace"))
                rest, end = rest + part.text, 0
                for m in _TURN.finditer(rest):
                    turns.update(f"{unescape(m[1])}\n{unescape(m[2])}\n".encode("utf-8", "replace"))
                    n, end = n + 1, m.end()
                rest = rest[end:]
            rows.append((conv, n, turns.hexdigest(), chars, loss.hexdigest(), size))
            if len(rows) >= 10_000:
                yield pd.DataFrame(rows)
                rows = []
        if rows:
            yield pd.DataFrame(rows)

    columns = ["conv", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    found = segments.select(F.col("conv_id").cast("string").alias("conv"), "text", "learned").mapInPandas(
        lambda batches: (b.set_axis(columns, axis=1) for b in read(batches)),
        "conv string, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
    return found.withColumn("conv", F.col("conv").cast("bigint")).withColumnRenamed("conv", "conv_id")
