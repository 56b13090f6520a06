"""A small sandboxed language for chat templates, compiled to Python closures.

    {{ bos }}{% for message in messages %}[{{ upper(message.role) }}]
    {% if message.role == 'assistant' %}{% generation %}{{ message.content }}{% endgeneration %}
    {% else %}{{ message.content }}{% endif %}{% endfor %}

Supported tags are ``{{ value }}``, ``{# comment #}``, ``if``/``elif``/``else``, ``generation`` (which marks
the training targets), and one top-level ``for`` over the messages. A ``-`` just inside a tag delimiter
strips the adjacent whitespace. Expressions use Python syntax, restricted to literals, comparisons,
``and``/``or``/``not``, ``+``, ``-``, integer ``%``, ``x if c else y``, the supplied constants and functions,
a message's ``role`` and ``content``, and ``loop.index0``, ``index``, ``first``, ``last`` and ``length``.
The filter ``x | f`` means ``f(x)`` and binds tighter than ``+``. All names are resolved at compile time, so a
template cannot access arbitrary Python objects, and its output size is linear in the conversation length.
"""

from __future__ import annotations

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

from linetally.operators.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

FUNCTIONS = {
    "trim": str.strip,
    "lower": str.lower,
    "upper": str.upper,
    "capitalize": str.capitalize,
    "length": len,
}

_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda number, divisor: operator.index(number) % divisor,
    ast.Not: operator.not_,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, items: item in items,
    ast.NotIn: lambda item, items: item not in items,
}
_STRING_OR_PIPE_PATTERN = re.compile(
    r"""('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")|\|""", re.DOTALL
)
_TAG_PATTERN = re.compile(
    r"""
    \{\# .*? \#\}
    | (?: \s* \{ ([{%]) - | \{ ([{%]) )
      ( (?: '(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | [^'"] )*? )
      (?: - [}%] \} \s* | [}%] \} )
    """,
    re.DOTALL | re.VERBOSE,
)


class TemplateError(ValueError):
    """Raised when a template is malformed or uses an unsupported construct."""


class Turn(NamedTuple):
    """The message and loop state available inside a template's loop."""

    role: str
    content: str
    index0: int
    length: int


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Field:
    name: str


@dataclass(frozen=True)
class Call:
    function: Callable[..., Any]
    arguments: Sequence[Node]


@dataclass(frozen=True)
class Conditional:
    test: Node
    yes: Node
    no: Node


@dataclass(frozen=True)
class Block:
    """A sequence of nodes rendered in order. The output is included in the loss mask if ``generated`` is set."""

    nodes: Sequence[Node]
    generated: bool = False


Node = Constant | Field | Call | Conditional | Block

_POSITION = Call(operator.add, (Field("index0"), Constant(1)))
_LOOP_FIELDS = {
    "loop.index0": Field("index0"),
    "loop.index": _POSITION,
    "loop.length": Field("length"),
    "loop.first": Call(operator.eq, (Field("index0"), Constant(0))),
    "loop.last": Call(operator.eq, (_POSITION, Field("length"))),
}


@dataclass
class Output:
    """Rendered text, and the ``(start, end)`` code point spans of its generation blocks."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.pieces.append(text)
        self.length += len(text)


Writer = Callable[[Turn | None, Output], None]
Renderer = Callable[[Sequence[Turn]], Output]


def compile_template(source: str, bindings: Mapping[str, Any]) -> Renderer:
    """Compile a template into a renderer for consecutive turns. ``bindings`` supplies constants and extra functions.

    Content before the loop is rendered with a conversation's first turn and content after it with the last,
    so rendering a conversation in slices and concatenating the outputs matches rendering it all at once.
    """
    blocks = parse(source, bindings)
    try:
        write_prefix, write_body, write_suffix = (
            _compile_writer(fold(block)) for block in blocks
        )
    except (TypeError, ArithmeticError) as error:
        raise TemplateError(
            f"a constant expression cannot be computed: {error}"
        ) from error

    def render(turns: Sequence[Turn]) -> Output:
        output = Output()
        for turn in turns:
            if turn.index0 == 0:
                write_prefix(None, output)
            write_body(turn, output)
            if turn.index0 == turn.length - 1:
                write_suffix(None, output)
        return output

    return render


def parse(source: str, bindings: Mapping[str, Any]) -> tuple[Block, Block, Block]:
    """Parse a template into syntax trees for the sections before, inside and after the loop."""
    tokens = _tokenize(source)
    all_bindings = {"true": True, "false": False, **FUNCTIONS, **bindings}
    scope = {
        name: value if callable(value) else Constant(value)
        for name, value in all_bindings.items()
    }
    prefix, _, loop_header = _block(tokens, scope, "for")
    if not (loop_match := re.fullmatch(r"(\w+)\s+in\s+messages", loop_header)):
        raise TemplateError(f"the loop must run over the messages, not {loop_header!r}")
    message_fields = {
        f"{loop_match[1]}.{name}": Field(name) for name in ("role", "content")
    }
    return (
        prefix,
        _block(tokens, scope | message_fields | _LOOP_FIELDS, "endfor")[0],
        _block(tokens, scope, "<end>")[0],
    )


def fold(node: Node) -> Node:
    """Fold constant expressions, eliminate dead branches and merge adjacent text."""
    match node:
        case Call(function, arguments):
            arguments = [fold(argument) for argument in arguments]
            if all(isinstance(argument, Constant) for argument in arguments):
                return Constant(function(*[argument.value for argument in arguments]))
            return Call(function, arguments)
        case Conditional(test, if_true, if_false):
            test = fold(test)
            return (
                fold(if_true if test.value else if_false)
                if isinstance(test, Constant)
                else Conditional(test, fold(if_true), fold(if_false))
            )
        case Block(nodes, generated):
            merged: list[Node] = []
            for child in map(fold, nodes):
                for item in (
                    child.nodes
                    if isinstance(child, Block) and not child.generated
                    else [child]
                ):
                    if (
                        merged
                        and isinstance(item, Constant)
                        and isinstance(merged[-1], Constant)
                    ):
                        item = Constant(f"{merged.pop().value}{item.value}")
                    merged.append(item)
            return Block(merged, generated)
    return node


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield ``(kind, content)`` pairs, where kind is a tag keyword, ``<text>``, ``<value>`` or ``<end>``."""
    position = 0
    for tag in [*_TAG_PATTERN.finditer(source), None]:
        text = source[position : tag and tag.start()]
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a tag is not closed in {text!r}")
        if text:
            yield "<text>", text
        if tag and (tag[1] or tag[2]) == "{":
            yield "<value>", tag[3]
        elif tag and tag[3] is not None:
            yield re.match(r"\s*(\w*)\s*(.*)", tag[3].rstrip(), re.DOTALL).groups()
        position = tag and tag.end()
    yield "<end>", ""


def _block(
    tokens: Iterator[tuple[str, str]], scope: Mapping[str, Any], *end_keywords: str
) -> tuple[Block, str, str]:
    """Parse up to one of ``end_keywords`` and return the block, the closing keyword and its content."""
    nodes: list[Node] = []
    while True:
        keyword, content = next(tokens)
        if keyword in end_keywords:
            return Block(nodes), keyword, content
        if keyword == "<text>":
            nodes.append(Constant(content))
        elif keyword == "<value>":
            nodes.append(_parse_expression(content, scope))
        elif keyword == "if":
            nodes.append(_parse_conditional(content, tokens, scope))
        elif keyword == "generation":
            nodes.append(
                Block(_block(tokens, scope, "endgeneration")[0].nodes, generated=True)
            )
        else:
            raise TemplateError(
                f"expected {' or '.join(end_keywords)}, but found {keyword}"
            )


def _parse_conditional(
    test: str, tokens: Iterator[tuple[str, str]], scope: Mapping[str, Any]
) -> Conditional:
    if_true, end_keyword, next_test = _block(tokens, scope, "elif", "else", "endif")
    if end_keyword == "elif":
        return Conditional(
            _parse_expression(test, scope),
            if_true,
            _parse_conditional(next_test, tokens, scope),
        )
    return Conditional(
        _parse_expression(test, scope),
        if_true,
        _block(tokens, scope, "endif")[0] if end_keyword == "else" else Block([]),
    )


def _parse_expression(source: str, scope: Mapping[str, Any]) -> Node:
    def resolve_name(name: str) -> Node:
        if not isinstance(scope.get(name), Node):
            raise TemplateError(f"{name} is not a value here")
        return scope[name]

    def convert(node: ast.expr) -> Node:
        match node:
            case ast.Constant(str() | int() as value):
                return Constant(value)
            case ast.Name(name):
                return resolve_name(name)
            case ast.Attribute(ast.Name(object_name), name) | ast.Subscript(
                ast.Name(object_name), ast.Constant(name)
            ):
                return resolve_name(f"{object_name}.{name}")
            case ast.List(items) | ast.Tuple(items):
                return Call(lambda *values: values, [convert(item) for item in items])
            case ast.Call(ast.Name(name), [argument], []) if callable(scope.get(name)):
                return Call(scope[name], [convert(argument)])
            case ast.BinOp(argument, ast.MatMult(), ast.Name(name)) if callable(
                scope.get(name)
            ):
                return Call(scope[name], [convert(argument)])
            case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
                return Call(_OPERATORS[type(op)], [convert(operand)])
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
                type(op) in _OPERATORS
            ):
                return Call(_OPERATORS[type(op)], [convert(left), convert(right)])
            case ast.BoolOp(op, [first, *rest]):
                left = convert(first)
                right = convert(ast.BoolOp(op, rest) if rest[1:] else rest[0])
                return (
                    Conditional(left, right, left)
                    if isinstance(op, ast.And)
                    else Conditional(left, left, right)
                )
            case ast.IfExp(test, if_true, if_false):
                return Conditional(convert(test), convert(if_true), convert(if_false))
        raise TemplateError(f"{ast.unparse(node)} is not part of the template language")

    # Python's "|" has too low a precedence for a filter, so rewrite it to "@", which binds tighter.
    rewritten = _STRING_OR_PIPE_PATTERN.sub(lambda m: m[1] or "@", source)
    try:
        return convert(ast.parse(f"({rewritten})", mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"{source.strip()!r} is not an expression") from error


def _compile_evaluator(node: Node) -> Callable[[Turn | None], Any]:
    match node:
        case Constant(value):
            return lambda turn: value
        case Field(name):
            return operator.attrgetter(name)
        case Call(function, arguments):
            operands = [_compile_evaluator(argument) for argument in arguments]
            return lambda turn: function(*[operand(turn) for operand in operands])
    test, if_true, if_false = map(_compile_evaluator, (node.test, node.yes, node.no))
    return lambda turn: if_true(turn) if test(turn) else if_false(turn)


def _compile_writer(node: Node) -> Writer:
    if isinstance(node, Conditional):
        test = _compile_evaluator(node.test)
        if_true = _compile_writer(node.yes)
        if_false = _compile_writer(node.no)
        return lambda turn, output: (if_true if test(turn) else if_false)(turn, output)
    if not isinstance(node, Block):
        evaluate = _compile_evaluator(node)
        return lambda turn, output: output.write(str(evaluate(turn)))
    child_writers = [_compile_writer(child) for child in node.nodes]
    generated = node.generated

    def write(turn: Turn | None, output: Output) -> None:
        start = output.length
        n_existing_spans = len(output.spans)
        for write_child in child_writers:
            write_child(turn, output)
        if generated:
            output.spans[n_existing_spans:] = [(start, output.length)]

    return write
