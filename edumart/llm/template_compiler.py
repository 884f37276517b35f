"""Compile a chat template by constant-folding its syntax tree and converting the result to Python closures.

Templates are sandboxed: they can call only the `FUNCTIONS` allowlist and cannot access Python attributes. Each
has a single loop, so rendering is linear in the conversation length. Source text is never evaluated.
"""

import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from edumart.llm import template_syntax as syntax
from edumart.llm.template_syntax import (
    Block,
    Call,
    Conditional,
    Constant,
    Emit,
    Expression,
    TemplateError,
)

Message = Mapping[str, str]
Scope = dict[str, object]


@dataclass
class Rendering:
    """Rendered text and the code point `spans` covered by generation blocks."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    @property
    def text(self) -> str:
        return "".join(self.pieces)


class Template:
    """A compiled template. `constants`, such as special tokens, are folded at compile time.

    Besides its own message and `loop`, a turn can access `messages[0]`, `messages | length` and variables set
    before the loop, so any slice of a conversation can be rendered independently. Undefined names and keys
    evaluate to none, which renders as an empty string.
    """

    def __init__(self, source: str, constants: Mapping[str, object] | None = None):
        self._source = source
        self._constants = dict(constants or {})
        self.tree = fold_constants(syntax.parse(source), self._constants)
        self._opening, self._turn, self._closing = map(
            _block, (self.tree.opening, self.tree.turn, self.tree.closing)
        )

    def __reduce__(self) -> tuple:
        return Template, (self._source, self._constants)

    def render(
        self,
        messages: Sequence[Message],
        start: int = 0,
        total: int | None = None,
        first: Message | None = None,
    ) -> Rendering:
        """Render a conversation, or a slice from turn `start` given the `total` turn count and `first` message."""
        total = len(messages) if total is None else total
        scope = {"messages": _MessagesView(first or next(iter(messages), None), total)}
        output = Rendering()
        try:
            self._opening(scope, Rendering() if start else output)
            for i, message in enumerate(messages, start):
                loop = {
                    "index": i + 1,
                    "index0": i,
                    "first": i == 0,
                    "last": i == total - 1,
                    "length": total,
                }
                self._turn({**scope, "loop": loop, self.tree.variable: message}, output)
            if start + len(messages) == total:
                self._closing(scope, output)
        except (TypeError, ZeroDivisionError) as error:
            raise TemplateError(f"cannot render: {error}") from error
        return output


@dataclass(frozen=True)
class _MessagesView:
    first: Message | None
    total: int

    def __len__(self) -> int:
        return self.total


def _get_item(container: object, key: object) -> object:
    if isinstance(container, _MessagesView):
        if key != 0:
            raise TemplateError(
                "only the first of the messages can be read by its index"
            )
        return container.first
    if isinstance(container, dict):
        return container.get(key)
    if isinstance(container, str | list | tuple) and isinstance(key, int):
        return container[key] if -len(container) <= key < len(container) else None
    return None


def _to_text(value: object) -> str:
    return "" if value is None else str(value)


def _raise_template_error(reason: str) -> None:
    raise TemplateError(reason)


FUNCTIONS: Mapping[str, Callable] = {
    "[]": _get_item,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda left, right: operator.index(left) % right,
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda item, container: item in container,
    "not in": lambda item, container: item not in container,
    "not": operator.not_,
    "list": lambda *items: items,
    "capitalize": str.capitalize,
    "default": lambda value, default: default if value is None else value,
    "length": len,
    "lower": str.lower,
    "raise_exception": _raise_template_error,
    "replace": str.replace,
    "trim": str.strip,
    "upper": str.upper,
}


def fold_constants(tree: syntax.Tree, constants: Mapping[str, object]) -> syntax.Tree:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent text literals."""
    env = {name: value for name, value in constants.items() if name != "messages"}
    opening = _fold_block(tree.opening, env)
    turn_env = {
        name: value
        for name, value in env.items()
        if name not in ("loop", tree.variable)
    }
    return syntax.Tree(
        opening,
        tree.variable,
        _fold_block(tree.turn, turn_env),
        _fold_block(tree.closing, env),
    )


def _fold_block(block: Block, env: Scope) -> Block:
    """Fold a block using the constant bindings in `env`, updating them in place."""
    folded = []
    for statement in (new for old in block for new in _fold_statement(old, env)):
        match folded[-1:], statement:
            case [Emit(Constant(left))], Emit(Constant(right)):
                folded[-1] = Emit(Constant(left + right))
            case _:
                folded.append(statement)
    return tuple(folded)


def _fold_statement(statement: syntax.Statement, env: Scope) -> Block:
    match statement:
        case Emit(Call("~", operands)):
            return _fold_block(tuple(map(Emit, operands)), env)
        case Emit(value):
            if not isinstance(value := _fold_expression(value, env), Constant):
                return (Emit(value),)
            return (Emit(Constant(text)),) if (text := _to_text(value.value)) else ()
        case syntax.Set(name, value):
            if isinstance(value := _fold_expression(value, env), Constant):
                env[name] = value.value
                return ()
            env.pop(name, None)
            return (syntax.Set(name, value),)
        case syntax.Generation(body):
            return (syntax.Generation(_fold_block(body, env)),)
        case syntax.If(test, then, otherwise):
            if isinstance(test := _fold_expression(test, env), Constant):
                return _fold_block(then if test.value else otherwise, env)
            return (syntax.If(test, *_fold_branches(then, otherwise, env)),)


def _fold_branches(then: Block, otherwise: Block, env: Scope) -> list[Block]:
    """Fold both branches. Bindings identical in both stay constant; each branch assigns the rest at runtime."""
    scopes = dict(env), dict(env)
    blocks = [
        _fold_block(block, scope) for block, scope in zip((then, otherwise), scopes)
    ]
    env.clear()
    env.update(
        {
            name: value
            for name, value in scopes[0].items()
            if scopes[1].get(name, ...) is value
        }
    )
    return [
        (
            *block,
            *(
                syntax.Set(name, Constant(value))
                for name, value in scope.items()
                if name not in env
            ),
        )
        for block, scope in zip(blocks, scopes)
    ]


def _fold_expression(node: Expression | None, env: Scope) -> Expression | None:
    match node:
        case syntax.Name(name) if name in env:
            return Constant(env[name])
        case Conditional(test, then, otherwise):
            test, then, otherwise = (
                _fold_expression(child, env) for child in (test, then, otherwise)
            )
            if isinstance(test, Constant):
                return (then if test.value else otherwise) or test
            return Conditional(test, then, otherwise)
        case Call(function, arguments):
            if function not in FUNCTIONS:
                raise TemplateError(f"there is no function {function!r}")
            node = Call(
                function,
                tuple(_fold_expression(argument, env) for argument in arguments),
            )
            if all(isinstance(argument, Constant) for argument in node.arguments):
                try:
                    return Constant(_expression(node)({}))
                except (TemplateError, TypeError, ZeroDivisionError):
                    # Defer the error to render time, since this expression may never be evaluated.
                    return node
    return node


def _block(block: Block) -> Callable[[Scope, Rendering], None]:
    statements = [_statement(statement) for statement in block]

    def run(scope: Scope, output: Rendering) -> None:
        for statement in statements:
            statement(scope, output)

    return run


def _statement(statement: syntax.Statement) -> Callable[[Scope, Rendering], None]:
    match statement:
        case Emit(value):
            return _make_emitter(_expression(value))
        case syntax.Set(name, value):
            evaluate = _expression(value)
            return lambda scope, _: scope.update({name: evaluate(scope)})
        case syntax.Generation(body):
            return _make_generation_marker(_block(body))
        case syntax.If(test, then, otherwise):
            test_fn = _expression(test)
            then_fn = _block(then)
            else_fn = _block(otherwise)
            return lambda scope, output: (then_fn if test_fn(scope) else else_fn)(
                scope, output
            )


def _make_emitter(
    evaluate: Callable[[Scope], object],
) -> Callable[[Scope, Rendering], None]:
    def emit(scope: Scope, output: Rendering) -> None:
        output.pieces.append(text := _to_text(evaluate(scope)))
        output.length += len(text)

    return emit


def _make_generation_marker(
    body: Callable[[Scope, Rendering], None],
) -> Callable[[Scope, Rendering], None]:
    def record_span(scope: Scope, output: Rendering) -> None:
        start = output.length
        span_index = len(output.spans)
        body(scope, output)
        output.spans[span_index:] = [(start, output.length)]

    return record_span


def _expression(node: Expression) -> Callable[[Scope], object]:
    match node:
        case Constant(value):
            return lambda _: value
        case syntax.Name(name):
            return lambda scope: scope.get(name)
        case Call(name, arguments):
            function = FUNCTIONS[name]
            arg_fns = [_expression(argument) for argument in arguments]
            return lambda scope: function(*[arg_fn(scope) for arg_fn in arg_fns])
        case Conditional(test, then, otherwise):
            test_fn, then_fn, else_fn = (
                child and _expression(child) for child in (test, then, otherwise)
            )

            def evaluate_conditional(scope: Scope) -> object:
                branch_fn = then_fn if (value := test_fn(scope)) else else_fn
                return branch_fn(scope) if branch_fn else value

            return evaluate_conditional
