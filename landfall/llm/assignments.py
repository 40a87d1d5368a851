"""Extract constant assignments from source code and configuration files.

The lexer is language-agnostic because code can be embedded in prose. It matches common assignment
syntaxes, then parses the literals and references that follow.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

NAME = r"[A-Za-z_][\w.-]*+"

# Matches an assignment up to its value. Each alternative has one capture group: the name.
ASSIGNMENT_TARGET = re.compile(
    rf"""
      <({NAME})>\s*+(?=[^<\s]++\s*+</)                          # <name>value</name>
    | (?<![\w.-]) (?:
          (?:key|name)=["']({NAME})["'][ ]++value=              # key="name" value="value"
        | (?:\#define|ENV|setenv)[ \t]++({NAME})[ \t]++(?!=)    # directives
        | --({NAME})[ ](?![-=])                                 # --name value
        | (?:[\w.]*\.)?set_?({NAME})\(                          # setName(value)
        | -{{0,2}}({NAME})["']?\]?                              # name, "name" or ["name"]
          (?::[ ]?&?[\w.\[\]]++(?=[ ]=[ ]))?                    # a declared type
          [ \t]*+(?::=|=>|<-|=(?!=)|:(?![:/]))[ \t]*+
      )
    """,
    re.ASCII | re.VERBOSE,
)

TERM = re.compile(
    r"""
      (?P<prefix>[bfru]{0,2})
      (?: (?P<fence>\"\"\"|''') (?P<block>.*?) (?P=fence)
        | (?P<quote>["'`]) (?P<line>(?:\\.|(?!(?P=quote))[^\\\n])*+) (?P=quote) )
    | \$\{(?P<braced>[\w.-]++)\}
    | (?P<bare>[^\s"'`,;:=&<>()\[\]{}]++=*+) (?![(\[])
    """,
    re.ASCII | re.DOTALL | re.VERBOSE,
)
OPENING_PAREN = re.compile(r"(?:\(\s*+)?")
CONCAT_OPERATOR = re.compile(
    r"""[ \t]*+(?:\+|\|\||\.\.?(?=[ $"']))\s*+|[ \t]*+(?:\\\n\s*+)?(?=["'])"""
)
CONCAT_OPERATOR_IN_PARENS = re.compile(r"""\s*+(?:\+\s*+|(?=["']))""")
INTERPOLATION = re.compile(r"\$?\{([\w.-]++)\}|\$(\w++)", re.ASCII)


@dataclass(eq=False)
class Constant:
    """A value built from literals and earlier constants, which are referenced rather than copied."""

    literals: list[tuple[int, int]] = field(default_factory=list)
    parts: list["Constant"] = field(default_factory=list)
    length: float = 0
    characters: set[str] = field(default_factory=set)
    is_quoted: bool = False

    def add_literal(self, text: str, start: int, end: int) -> None:
        """Append the span ``text[start:end]`` as a literal."""
        if end > start:
            self.literals.append((start, end))
            self.length += float(end - start)
            self.characters.update(text[start:end])

    def add_part(self, part: "Constant") -> None:
        """Append a reference to another constant."""
        self.parts.append(part)
        self.length += part.length
        self.characters |= part.characters
        self.is_quoted |= part.is_quoted

    def unseen_literals(self, seen: set["Constant"]) -> Iterator[tuple[int, int]]:
        """Yield this value's literal spans, skipping constants in ``seen`` and adding the rest to it."""
        stack = [self]
        while stack:
            if (constant := stack.pop()) not in seen:
                seen.add(constant)
                stack += constant.parts
                yield from constant.literals


def parse_assignments(text: str) -> Iterator[tuple[str, Constant]]:
    """Yield ``(name, constant)`` for each constant assignment, in source order.

    Constants propagate through direct references, concatenation and interpolation, with each name
    resolving to its most recent value. Function call results are not treated as constants.
    """
    symbols: dict[str, Constant] = {}
    for target in ASSIGNMENT_TARGET.finditer(text):
        name = target[target.lastindex]
        value = _parse_value(text, target.end(), symbols)
        symbols[name] = value
        if value.length:
            yield name, value


def _parse_value(text: str, position: int, symbols: dict[str, Constant]) -> Constant:
    value = Constant()
    delimiter = OPENING_PAREN.match(text, position)
    concat_pattern = CONCAT_OPERATOR_IN_PARENS if delimiter[0] else CONCAT_OPERATOR
    value_start = delimiter.end()
    while delimiter and (term := TERM.match(text, delimiter.end())):
        name = term["braced"] or (term["bare"] or "").removeprefix("$")
        if name in symbols:
            value.add_part(symbols[name])
        elif term["prefix"] is not None:
            _add_string(
                value, text, *term.span("block" if term["fence"] else "line"), symbols
            )
        elif term["bare"] and term.start() == value_start:
            # Configuration files use unquoted strings and don't concatenate them.
            value.add_literal(text, *term.span())
            break
        delimiter = concat_pattern.match(text, term.end())
    return value


def _add_string(
    value: Constant, text: str, start: int, end: int, symbols: dict[str, Constant]
) -> None:
    """Append a quoted string to ``value``, resolving interpolated references.

    ``{name}`` and ``${name}`` are always references; ``$name`` is one only if the name is defined.
    """
    value.is_quoted = True
    for reference in INTERPOLATION.finditer(text, start, end):
        name = reference[reference.lastindex]
        if reference[1] or name in symbols:
            value.add_literal(text, start, reference.start())
            value.add_part(symbols.get(name, Constant()))
            start = reference.end()
    value.add_literal(text, start, end)
