"""Chats as training text, written by templates in a small sandboxed language.

A template is parsed into a syntax tree, constant parts of the tree are folded, and the rest
becomes Python closures. The language knows text, `{{ value }}`, `{% if %}`, `{% for %}` and
`{% generation %}`, which marks what a model should learn to write. Values are names, `.field`
lookups in dictionaries, strings, whole numbers, `==`, `!=`, `not`, `and`, `or`, `+` and the
filters given to `compile_template`. There are no calls and no Python attributes, so a
template can only format what it is given.

Control strings inside a text are escaped: one backslash goes in after their first character.
Texts that already hold such an escaped form get one more, so `unescape` is exact.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Strings that common chat formats give a meaning.
CONTROL_STRINGS = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")

#: Each turn: its role, a line break and its text, of which assistants' texts are learned.
TEMPLATE = (
    "{% for m in messages %}<|im_start|>{{ m.role | header }}\n"
    "{% if m.role == 'assistant' %}{% generation %}{{ m.text | escape }}{% endgeneration %}"
    "{% else %}{{ m.text | escape }}{% endif %}<|im_end|>\n{% endfor %}"
)
_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.S)

_RAW = re.compile("|".join(rf"({re.escape(c[0])}\\*)({re.escape(c[1:])})" for c in CONTROL_STRINGS))
_ESCAPED = re.compile("|".join(rf"({re.escape(c[0])}\\*)\\({re.escape(c[1:])})" for c in CONTROL_STRINGS))


def escape(text: str) -> str:
    return _RAW.sub(lambda m: "\\".join(g for g in m.groups() if g is not None), text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: "".join(g for g in m.groups() if g is not None), text)


def _header(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _from_header(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(text))


FILTERS: dict[str, Callable[[str], str]] = {"escape": escape, "header": _header}


class Output:
    """Text written so far and the stretches of it that a model should learn."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.learned: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


Writer = Callable[[Output, dict], None]
_TAG = re.compile(r"\{\{(.*?)\}\}|\{%(.*?)%\}", re.S)
_TOKEN = re.compile(r"\s*(?:('[^']*'|\"[^\"]*\")|(\d+)|([A-Za-z_]\w*)|(==|!=|[.|+()]))")


class _Expression:
    """One value: a tree of (operator, operands) whose constant branches are folded."""

    def __init__(self, source: str, filters: dict[str, Callable]):
        self.source, self.filters, self.tokens, at = source, filters, [], 0
        source = source.rstrip()
        while at < len(source):
            m = _TOKEN.match(source, at)
            if not m:
                raise SyntaxError(f"unexpected text in template value: {source[at:]!r}")
            self.tokens.append((m.lastindex, m[m.lastindex]))
            at = m.end()
        self.tree = self._binary(0)
        if self.tokens:
            raise SyntaxError(f"unexpected {self.tokens[0][1]!r} in template value {self.source!r}")

    def _take(self, *wanted: str) -> str | None:
        if self.tokens and self.tokens[0][0] != 1 and self.tokens[0][1] in wanted:
            return self.tokens.pop(0)[1]
        return None

    def _binary(self, level: int) -> tuple:
        levels = (("or",), ("and",), ("==", "!="), ("+",))
        if level == len(levels):
            return self._filtered()
        if level == 2 and self._take("not"):
            return _folded(("not", self._binary(2)))
        left = self._binary(level + 1)
        while sign := self._take(*levels[level]):
            left = _folded((sign, left, self._binary(level + 1)))
        return left

    def _filtered(self) -> tuple:
        value = self._single()
        while sign := self._take(".", "|"):
            if not self.tokens or self.tokens[0][0] != 3:
                raise SyntaxError(f"a name must follow {sign!r} in template value {self.source!r}")
            name = self.tokens.pop(0)[1]
            if sign == "|" and name not in self.filters:
                raise SyntaxError(f"unknown filter {name!r}")
            value = ("field", value, name) if sign == "." else _folded(("filter", value, ("constant", self.filters[name])))
        return value

    def _single(self) -> tuple:
        if self._take("("):
            value = self._binary(0)
            if not self._take(")"):
                raise SyntaxError(f"missing ) in template value {self.source!r}")
            return value
        if not self.tokens or self.tokens[0][0] == 4:
            raise SyntaxError(f"missing value in template value {self.source!r}")
        kind, text = self.tokens.pop(0)
        return ("constant", text[1:-1]) if kind == 1 else ("constant", int(text)) if kind == 2 else ("name", text)


_OPERATORS: dict[str, Callable] = {
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "+": lambda a, b: a + b,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
    "not": lambda a: not a,
    "filter": lambda value, function: function(value),
}


def _folded(tree: tuple) -> tuple:
    if all(operand[0] == "constant" for operand in tree[1:]):
        return "constant", _OPERATORS[tree[0]](*(operand[1] for operand in tree[1:]))
    return tree


def _value(tree: tuple) -> Callable[[dict], Any]:
    kind, *rest = tree
    if kind == "constant":
        return lambda names, constant=rest[0]: constant
    if kind == "name":
        return lambda names, name=rest[0]: names[name]
    if kind == "field":
        return lambda names, owner=_value(rest[0]), name=rest[1]: owner(names)[name]
    operate, operands = _OPERATORS[kind], [_value(operand) for operand in rest]
    return lambda names: operate(*(operand(names) for operand in operands))


def _block(nodes: list[tuple]) -> Writer:
    """Neighbouring constant texts become one write."""
    steps: list[Writer | str] = []
    for kind, *rest in nodes:
        if kind == "text" or kind == "value" and rest[0][0] == "constant":
            text = rest[0] if kind == "text" else str(rest[0][1])
            if steps and isinstance(steps[-1], str):
                text = steps.pop() + text
            steps.append(text)
        elif kind == "value":
            steps.append(lambda out, names, get=_value(rest[0]): out.write(str(get(names))))
        elif kind == "if":
            steps.append(_choice([(_value(test), _block(body)) for test, body in rest[0]]))
        elif kind == "for":
            steps.append(_loop(rest[0], _value(rest[1]), _block(rest[2])))
        else:
            steps.append(_generation(_block(rest[0])))
    writers = [(lambda out, names, text=s: out.write(text)) if isinstance(s, str) else s for s in steps]

    def write(out: Output, names: dict) -> None:
        for writer in writers:
            writer(out, names)

    return write


def _choice(cases: list[tuple[Callable, Writer]]) -> Writer:
    def write(out: Output, names: dict) -> None:
        for test, body in cases:
            if test(names):
                return body(out, names)

    return write


def _loop(name: str, items: Callable, body: Writer) -> Writer:
    def write(out: Output, names: dict) -> None:
        for item in items(names):
            body(out, names | {name: item})

    return write


def _generation(body: Writer) -> Writer:
    def write(out: Output, names: dict) -> None:
        begin = out.length
        body(out, names)
        out.learned.append((begin, out.length))

    return write


class _Parser:
    def __init__(self, source: str, filters: dict[str, Callable]):
        self.filters, self.pieces, at = filters, [], 0
        for m in _TAG.finditer(source):
            self.pieces += [("text", source[at : m.start()])] * (at < m.start())
            self.pieces.append(("value", m[1]) if m[1] is not None else ("tag", m[2].strip()))
            at = m.end()
        self.pieces += [("text", source[at:])] * (at < len(source))

    def value(self, source: str) -> tuple:
        return _Expression(source, self.filters).tree

    def nodes(self, *ends: str) -> tuple[list[tuple], str]:
        """Nodes up to a tag that starts with one of `ends`, and that tag."""
        found: list[tuple] = []
        while self.pieces:
            kind, text = self.pieces.pop(0)
            word, _, rest = text.partition(" ")
            if kind != "tag":
                found.append((kind, text if kind == "text" else self.value(text)))
            elif word in ends:
                return found, text
            elif word == "generation":
                found.append((word, self.nodes("endgeneration")[0]))
            elif word == "if":
                cases, tag = [], text
                while tag != "endif":
                    test = ("constant", True) if tag == "else" else self.value(tag.partition(" ")[2])
                    body, tag = self.nodes("elif", "else", "endif")
                    cases.append((test, body))
                found.append((word, cases))
            elif word == "for" and (m := re.fullmatch(r"(\w+)\s+in\s+(.+)", rest)):
                found.append((word, m[1], self.value(m[2]), self.nodes("endfor")[0]))
            else:
                raise SyntaxError(f"unexpected tag {text!r} in template")
        if ends:
            raise SyntaxError(f"template ends before {ends[-1]!r}")
        return found, ""


def compile_template(source: str, filters: dict[str, Callable] = FILTERS) -> Callable[..., Output]:
    """A function that renders the template with the names passed to it."""
    write = _block(_Parser(source, filters).nodes()[0])

    def render(**names: Any) -> Output:
        out = Output()
        write(out, names)
        return out

    return render


def read_back(formatted: str, learned: Iterable[tuple[int, int]]) -> tuple[list[tuple[str, str]], list[str]]:
    """The (role, text) turns of a chat written by TEMPLATE, and each learned text."""
    turns = [(_from_header(m[1]), unescape(m[2])) for m in _TURN.finditer(formatted)]
    return turns, [unescape(formatted[begin:end]) for begin, end in learned]


def format_chats(rows: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """One row per conv_id: `formatted`, the whole chat, and `learned`, the begin and end (in
    code points) of each stretch under the loss mask.

    `rows` has conv_id, turn, role and text. Turns stand in the order of `turn`, nulls first;
    rows of one turn are ordered by role and text, and repeated rows are repeated turns. A null
    role or text is empty. A chat, like a document, must fit into a task's memory."""
    compile_template(template)  # a mistake in the template shows here, not in a task

    def rendered(chats: pa.Array) -> pa.Array:
        render = compile_template(template)
        out = []
        for turns in chats.to_pylist():
            done = render(messages=[{"role": t["role"] or "", "text": t["text"] or ""} for t in turns])
            out.append({"formatted": "".join(done.parts), "learned": [{"begin": b, "end": e} for b, e in done.learned]})
        spans = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
        return pa.array(out, pa.struct([("formatted", pa.string()), ("learned", spans)]))

    chats = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    made = F.arrow_udf(rendered, "formatted string, learned array<struct<begin:int,end:int>>")("turns")
    return chats.select("conv_id", made.alias("made")).select("conv_id", "made.formatted", "made.learned")


def chat_digests(chats: DataFrame) -> DataFrame:
    """What the formatted text of each chat says when it is read back: digests of all turns
    and of the learned texts, with their sizes in code points."""
    import hashlib

    def digested(texts: pa.Array, masks: pa.Array) -> pa.Array:
        out = []
        for text, mask in zip(texts.to_pylist(), masks.to_pylist()):
            turns, learned = read_back(text, [(s["begin"], s["end"]) for s in mask])
            whole = "".join(f"{role}\n{said}\n" for role, said in turns)
            loss = "".join(learned)
            digest = [hashlib.sha256(x.encode()).hexdigest() for x in (whole, loss)]
            out.append(dict(zip(names, (len(turns), digest[0], len(loss), digest[1], len(text)))))
        return pa.array(out, pa.struct([(n, pa.string() if "sha" in n else pa.int64()) for n in names]))

    names = ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
    schema = ", ".join(f"{n} {'string' if 'sha' in n else 'long'}" for n in names)
    found = F.arrow_udf(digested, schema)("formatted", "learned")
    return chats.select("conv_id", found.alias("found")).select("conv_id", "found.*")
