"""Parser and syntax tree for the chat template language, a subset of Jinja.

A template is text with `{{ expression }}`, `{# comment #}` and the statements `if` / `elif` / `else`, `set`,
`generation` and one top-level `for name in messages`. A minus sign inside a tag delimiter strips whitespace on
that side. Expressions support strings, integers, lists, `true`, `false`, `none`, names, `a.key`, `a[key]`,
`a | filter(arguments)`, `%`, `~`, `+`, `-`, comparisons, `in`, `not`, `and`, `or` and `a if test else b`.
"""

import ast
import re
from collections import deque
from dataclasses import dataclass

_STRING_PATTERN = r"""'(?:[^'\\\n]|\\.)*'|"(?:[^"\\\n]|\\.)*\""""
_TAG_BODY_PATTERN = rf"""(?:{_STRING_PATTERN}|[^'"])*?"""
_TAG_PATTERN = re.compile(
    rf"(\{{\{{{_TAG_BODY_PATTERN}\}}\}}|\{{%{_TAG_BODY_PATTERN}%\}}|\{{#.*?#\}})",
    re.DOTALL,
)
_TOKEN_PATTERN = re.compile(rf"{_STRING_PATTERN}|\w+|[=!<>]=|\S")

# Binary operators, from lowest to highest precedence.
_PRECEDENCE_LEVELS = (
    ("==", "!=", "<", "<=", ">", ">=", "in", "not"),
    ("+", "-"),
    ("~",),
    ("%",),
)
_KEYWORDS = {"true": True, "false": False, "none": None}


class TemplateError(ValueError):
    """Raised when a template is malformed, violates the sandbox or rejects a conversation."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Call:
    """An operator or filter call."""

    function: str
    arguments: tuple["Expression", ...]


@dataclass(frozen=True)
class Conditional:
    """A short-circuiting conditional. A missing branch evaluates to the value of `test`."""

    test: "Expression"
    then: "Expression | None"
    otherwise: "Expression | None"


@dataclass(frozen=True)
class Emit:
    value: "Expression"


@dataclass(frozen=True)
class Set:
    name: str
    value: "Expression"


@dataclass(frozen=True)
class If:
    test: "Expression"
    then: "Block"
    otherwise: "Block"


@dataclass(frozen=True)
class Generation:
    """Marks the output of its body as a training target."""

    body: "Block"


@dataclass(frozen=True)
class Tree:
    """A parsed template: the blocks before, inside and after the message loop, and the loop `variable`."""

    opening: "Block"
    variable: str
    turn: "Block"
    closing: "Block"


Expression = Constant | Name | Call | Conditional
Statement = Emit | Set | If | Generation
Block = tuple[Statement, ...]


def parse(source: str) -> Tree:
    parser = _Parser(_tokens(source))
    opening, _ = parser.block("for")
    variable = parser.name()
    parser.expect("in", "messages", "%}")
    turn, _ = parser.block("endfor")
    parser.expect("%}")
    closing, _ = parser.block("end of template")
    return Tree(opening, variable, turn, closing)


def _tokens(source: str) -> deque[str]:
    """Tokenize a template, converting literal text to tags that emit it as a string."""
    segments = ["", *_TAG_PATTERN.split(source), ""]
    tokens = deque()
    for previous_tag, text, tag in zip(segments[::2], segments[1::2], segments[2::2]):
        if unclosed := re.search(r"\{[{%#].{0,20}", text):
            raise TemplateError(f"the tag {unclosed[0]!r} is not closed")
        text = text.lstrip() if previous_tag[-3:-2] == "-" else text
        tokens += ["{{", repr(text.rstrip() if tag[2:3] == "-" else text), "}}"]
        if tag[:2] in ("{{", "{%"):
            tokens += [
                tag[:2],
                *_TOKEN_PATTERN.findall(tag[2:-2].removeprefix("-").removesuffix("-")),
                tag[-2:],
            ]
    return tokens + deque(["{%", "end of template"])


class _Parser:
    def __init__(self, tokens: deque[str]):
        self._tokens = tokens

    def accept(self, *choices: str) -> str | None:
        return self._tokens.popleft() if self._tokens[0] in choices else None

    def expect(self, *tokens: str) -> None:
        for token in tokens:
            if not self.accept(token):
                raise self._error(repr(token))

    def name(self) -> str:
        if not self._tokens[0].isidentifier():
            raise self._error("a name")
        return self._tokens.popleft()

    def block(self, *end_tags: str) -> tuple[Block, str]:
        """Parse statements up to one of `end_tags` and return them with the tag that matched."""
        statements = []
        while True:
            if self.accept("{{"):
                statements.append(Emit(self._expression("}}")))
                continue
            self.expect("{%")
            if end_tag := self.accept(*end_tags):
                return tuple(statements), end_tag
            statements.append(self._statement(end_tags))

    def _statement(self, end_tags: tuple[str, ...]) -> Statement:
        if self.accept("if"):
            return self._conditional()
        if self.accept("set"):
            name = self.name()
            self.expect("=")
            return Set(name, self._expression("%}"))
        if not self.accept("generation"):
            raise self._error(" or ".join(("if", "set", "generation", *end_tags)))
        self.expect("%}")
        body, _ = self.block("endgeneration")
        self.expect("%}")
        return Generation(body)

    def _conditional(self) -> If:
        test, otherwise = self._expression("%}"), ()
        then, end_tag = self.block("elif", "else", "endif")
        if end_tag == "elif":
            return If(test, then, (self._conditional(),))
        if end_tag == "else":
            self.expect("%}")
            otherwise, _ = self.block("endif")
        self.expect("%}")
        return If(test, then, otherwise)

    def _expression(self, *end_tokens: str) -> Expression:
        value = self._either()
        if self.accept("if"):
            test = self._either()
            value = Conditional(
                test,
                value,
                self._expression() if self.accept("else") else Constant(None),
            )
        self.expect(*end_tokens)
        return value

    def _either(self) -> Expression:
        left = self._both()
        return Conditional(left, None, self._either()) if self.accept("or") else left

    def _both(self) -> Expression:
        left = self._negation()
        return Conditional(left, self._both(), None) if self.accept("and") else left

    def _negation(self) -> Expression:
        return (
            Call("not", (self._negation(),)) if self.accept("not") else self._binary(0)
        )

    def _binary(self, level: int) -> Expression:
        if level == len(_PRECEDENCE_LEVELS):
            return self._suffixed(self._atom())
        value = self._binary(level + 1)
        while operator := self.accept(*_PRECEDENCE_LEVELS[level]):
            if operator == "not":
                self.expect("in")
                operator = "not in"
            value = Call(operator, (value, self._binary(level + 1)))
        return value

    def _suffixed(self, value: Expression) -> Expression:
        while suffix := self.accept(".", "[", "|"):
            if suffix == "|":
                value = Call(
                    self.name(),
                    (value, *(self._items(")") if self.accept("(") else ())),
                )
            else:
                value = Call(
                    "[]",
                    (
                        value,
                        (
                            Constant(self.name())
                            if suffix == "."
                            else self._expression("]")
                        ),
                    ),
                )
        return value

    def _atom(self) -> Expression:
        if self.accept("("):
            return self._expression(")")
        if self.accept("["):
            return Call("list", self._items("]"))
        if self.accept("-"):
            return Call("-", (Constant(0), self._atom()))
        if self._tokens[0].isdecimal():
            return Constant(int(self._tokens.popleft()))
        if re.fullmatch(_STRING_PATTERN, self._tokens[0]):
            return Constant(ast.literal_eval(self._tokens.popleft()))
        name = self.name()
        if self.accept("("):
            return Call(name, self._items(")"))
        return (
            Constant(_KEYWORDS[name.lower()])
            if name.lower() in _KEYWORDS
            else Name(name)
        )

    def _items(self, end_token: str) -> tuple[Expression, ...]:
        items = []
        while not self.accept(end_token):
            if items:
                self.expect(",")
            items.append(self._expression())
        return tuple(items)

    def _error(self, expected: str) -> TemplateError:
        return TemplateError(f"expected {expected}, found {self._tokens[0]!r}")
