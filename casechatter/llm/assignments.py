"""A lexer that extracts source code and configuration assignments from anywhere in a text.

It recognises ``name = "x"``, ``name: str = "x"``, ``name := x``, ``name += x``, ``"name": "x"``, ``name: x``,
``'name' => 'x'``, ``table["name"] = x``, ``NAME=x``, ``--name=x`` and ``<name>x</name>``; the directives
``#define NAME x`` and ``ENV NAME x``; calls such as ``setName("x")`` and ``put("name", "x")``; and a ``value``
field that follows a ``name`` or ``key`` field, as in XML properties and container manifests.

A value is one or more terms concatenated with ``+``: quoted strings, bare words and references to earlier
assignments, including ``$name``, ``${name}`` and ``{name}`` interpolations. Triple quotes, backticks and YAML
block scalars may span lines. Lexing time is linear in the length of the text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from typing import NamedTuple

_TARGET_PATTERN = re.compile(
    r"""(?<![\w.$-]) [.$-]*+ (?P<name>[A-Za-z_][\w.-]*+)
        (?: ["']? \]? (?: [ \t]*+ : [ \t]*+ [\w.&\[\]]++ (?=[ \t]++=) )?
            [ \t]*+ (?P<operator> := | => | \+= | =(?!=) | :(?![:/]) | >(?=[^<>\s]++</) )
          | (?: (?<=\#define) | (?<=^ENV) ) [ \t]++ (?P<declared>\w++) (?=[ \t]++[^\s=])
          | (?P<call> \( ) (?: \s*+ ["'] (?P<key>[A-Za-z_][\w.-]*+) ["'] \s*+ , \s*+ )? )""",
    re.VERBOSE | re.MULTILINE,
)
_SETTER_PATTERN = re.compile(r"set[A-Z_]")
# Functions that take a key followed by its value or default.
_KEY_VALUE_FUNCTIONS = {
    *"config define get getProperty getenv option put set setProperty setdefault setenv".split()
}
_KEY_FIELD_NAMES = {"name", "key"}
_FIELD_SEPARATOR_PATTERN = re.compile(
    r"""[\s,"']*+ (?: </\w++> \s*+ < )?""", re.VERBOSE
)
_BLOCK_SCALAR_PATTERN = re.compile(
    r"[ \t]*+[|>][+-]?[ \t\r]*+\n(?P<indent> ++)(?P<lines>[^\r\n]++(?:\r?\n(?P=indent)[^\r\n]++)*+)"
)
_TERM_PATTERN = re.compile(
    r"""[ \t]*+ (?: \( \s*+ )?
        (?: [bfruBFRU]{0,2} (?P<quote> (?P<spans_lines> "{3} | '{3} | ` ) | ["'] )
            (?P<string> (?: \\. | (?!(?P=quote)) (?(spans_lines) [\s\S] | [^\\\n] ) )*+ ) (?P=quote)
          | (?P<word> (?: \$\{\w++\} | [^\s"'`,;(){}<>\[\]] )++ ) (?P<call> [(\[] )? )""",
    re.VERBOSE,
)
_CONCATENATION_PATTERN = re.compile(
    r"""[ \t]*+ \+ \s*+ | (?<=\+) (?=["'`])""", re.VERBOSE
)
_INTERPOLATION_PATTERN = re.compile(r"\$?\{(\w++)\}|\$([A-Za-z_]\w*+)")
# Values such as connection strings are scanned for nested assignments.
# A value over this length is skipped if it starts inside another value over this length.
_MAX_NESTED_VALUE_LENGTH = 512


class Literal(NamedTuple):
    start: int
    end: int
    quoted: bool


@dataclass(eq=False)
class Assignment:
    """An assignment's target ``name``, the ``literals`` in its value and the earlier assignments it ``uses``."""

    name: str
    literals: list[Literal] = field(default_factory=list)
    uses: list[Assignment] = field(default_factory=list)


def parse_assignments(text: str) -> list[Assignment]:
    """Return the assignments in source order. A reference resolves to the latest preceding assignment of that name."""
    assignments: list[Assignment] = []
    symbol_table: dict[str, Assignment] = {}
    position = value_end = long_value_end = 0
    while target := _TARGET_PATTERN.search(text, position):
        name, position = _parse_target(target)
        if not name:
            continue
        if (
            name.lower() == "value"
            and assignments
            and _FIELD_SEPARATOR_PATTERN.fullmatch(text, value_end, target.start())
        ):
            name = _consume_key_field(text, assignments[-1]) or name
        assignment = Assignment(name)
        if target["operator"] == "+=" and assignment.name in symbol_table:
            assignment.uses.append(symbol_table[assignment.name])
        value_end = _parse_value(text, position, assignment, symbol_table)
        if value_end - position > _MAX_NESTED_VALUE_LENGTH:
            if position < long_value_end:
                position = value_end
            else:
                long_value_end = value_end
        symbol_table[assignment.name] = assignment
        assignments.append(assignment)
    return assignments


def _parse_target(target: re.Match) -> tuple[str | None, int]:
    """Return the target name and the start offset of its value. The name is ``None`` for a call that assigns nothing."""
    if not target["call"]:
        return target["declared"] or target["name"], target.end()
    function_name = target["name"].rpartition(".")[2]
    if target["key"] and function_name in _KEY_VALUE_FUNCTIONS:
        return target["key"], target.end()
    return function_name if _SETTER_PATTERN.match(function_name) else None, target.end(
        "call"
    )


def _consume_key_field(text: str, previous: Assignment) -> str | None:
    """Pop and return the only literal of a ``name`` or ``key`` field, which names the value that follows it."""
    if previous.name.lower() not in _KEY_FIELD_NAMES or len(previous.literals) != 1:
        return None
    start, end, _ = previous.literals.pop()
    return text[start:end]


def _parse_value(
    text: str,
    position: int,
    assignment: Assignment,
    symbol_table: dict[str, Assignment],
) -> int:
    """Add the terms starting at ``position`` to the assignment and return the end offset. Stop at calls, which are not constants."""
    if block := _BLOCK_SCALAR_PATTERN.match(text, position):
        _add_literals(text, *block.span("lines"), True, assignment, symbol_table)
        return block.end()
    while (term := _TERM_PATTERN.match(text, position)) and not term["call"]:
        names = term["word"].removesuffix("+").split("+") if term["word"] else []
        if names and all(name in symbol_table for name in names):
            assignment.uses += [symbol_table[name] for name in names]
        else:
            _add_literals(
                text,
                *term.span("word" if names else "string"),
                not names,
                assignment,
                symbol_table,
            )
        if not (concatenation := _CONCATENATION_PATTERN.match(text, term.end())):
            return term.end()
        position = concatenation.end()
    return term.end() if term else position


def _add_literals(
    text: str,
    start: int,
    end: int,
    quoted: bool,
    assignment: Assignment,
    symbol_table: dict[str, Assignment],
) -> None:
    """Split a term into literals and references. An unresolved ``$name`` within a longer term is kept as literal text."""
    term_span = (start, end)
    for placeholder in _INTERPOLATION_PATTERN.finditer(text, start, end):
        referenced = symbol_table.get(placeholder[1] or placeholder[2])
        if referenced or placeholder[1] or placeholder.span() == term_span:
            assignment.uses += [referenced] if referenced else []
            assignment.literals += (
                [Literal(start, placeholder.start(), quoted)]
                if start < placeholder.start()
                else []
            )
            start = placeholder.end()
    if start < end:
        assignment.literals.append(Literal(start, end, quoted))
