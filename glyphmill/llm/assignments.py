"""Parse assignments in source code and config files, and score literals by the names they flow into.

A single lexer handles the common syntaxes: ``name = value``, ``name: value``, ``name := value``, ``"name" => value``,
``table["name"] = value`` and ``<name>value</name>``. A value is a string, an unquoted word, a previously defined
constant, or several of these combined with ``+`` or interpolation. Parsing is linear in the length of the text.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

# Sensitivity weights: how strongly each word in a name suggests that the value is a secret.
SENSITIVE_WORDS = {
    "apikey": 1.0,
    "auth": 0.7,
    "authorization": 0.9,
    "bearer": 0.9,
    "credential": 0.9,
    "credentials": 0.9,
    "key": 0.5,
    "pass": 0.8,
    "passphrase": 1.0,
    "passwd": 1.0,
    "password": 1.0,
    "pwd": 0.8,
    "secret": 1.0,
    "token": 0.9,
}

# Qualifiers that mark a "key" as a secret, and name suffixes that indicate metadata rather than the secret itself.
KEY_KINDS = frozenset(
    "access account api app client encryption license master private session signing ssh".split()
)
METADATA_WORDS = frozenset(
    "count dir endpoint env expiry field file format header hint id label length message name path pattern "
    "policy prefix prompt regex size timeout ttl type uri url".split()
)

# Placeholder values that are not real secrets.
PLACEHOLDER = re.compile(
    r"none|null|nil|true|false|todo|change_?me|example|placeholder|\[?redacted\]?|your[_ -].*"
    r"|[x*.]+|<.*>|\{\{.*\}\}",
    re.IGNORECASE,
)

MIN_LENGTH = 6

_MAX_TARGET_LENGTH = 128
_OPERATOR = re.compile(r"[=:>](?:(?<=:)=|(?<==)>|(?<![=!<>]=)(?<!::)(?![=:]|//))")
_STRING_TYPE = re.compile(
    r"(?::[ \t]*(?:&?str|[sS]tring|bytes|SecretStr|(?:Final|Optional)(?:\[str\])?)| string)\Z"
)

# Targets are matched on the reversed text before the operator.
_REVERSED_NAME = re.compile(r"""\]?\[?["']?([\w.-]+)""")
_REVERSED_TAG = re.compile(r"([\w.-]+)<")

_TERM = re.compile(
    r"""[ \t]*+(?:\(\s*+)?
    (?: (?P<prefix>[bfru]{0,2}) (?P<quote>["']{3}|["'`]) (?P<string>(?:\\.|(?!(?P=quote))[^\\\n])*+) (?P=quote)
      | (?P<bare>(?:\$\{[\w.]++\}|[^\s"'`,;:&=(){}\[\]<>])++=*+) (?![(\[])
    )""",
    re.VERBOSE,
)
_CONCATENATION = re.compile(r"""[ \t]*+(?:\+\s*+|(?=["']))""")
_INTERPOLATION = re.compile(r"\$\{([\w.]++)\}|\A\$([A-Za-z_]\w*+)\Z|%\((\w++)\)s")
_FORMAT_INTERPOLATION = re.compile(r"\{([\w.]++)\}")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


@dataclass
class Assignment:
    """A target name and its constant value, made up of literals and references to earlier assignments."""

    target: str
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list["Assignment"] = field(default_factory=list)
    characters: set[str] = field(default_factory=set)
    length: int = 0
    quoted: bool = False
    rating: tuple[float, str] = (0.0, "")

    def add_literal(self, text: str, start: int, end: int) -> None:
        if start < end and not PLACEHOLDER.fullmatch(text, start, end):
            self.literals.append((start, end))
            self.characters.update(text[start:end])
            self.length += end - start

    def add_source(self, source: "Assignment") -> None:
        self.sources.append(source)
        self.characters |= source.characters
        self.length += min(source.length, MIN_LENGTH)
        self.quoted |= source.quoted


def score_literals(text: str) -> Iterator[tuple[int, int, float, str]]:
    """Yield ``(start, end, score, target)`` per assigned literal, using the highest-scoring target it flows into."""
    for assignment in reversed(list(parse_assignments(text))):
        direct_rating = (
            name_sensitivity(assignment.target) * _value_plausibility(assignment),
            assignment.target,
        )
        rating = max(assignment.rating, direct_rating)
        for source in assignment.sources:
            source.rating = max(source.rating, rating)
        for start, end in assignment.literals:
            yield start, end, *rating


def parse_assignments(text: str) -> Iterator[Assignment]:
    """Yield the assignments in ``text`` in order, resolving each referenced name to its latest assignment."""
    constants: dict[str, Assignment] = {}
    for operator in _OPERATOR.finditer(text):
        lhs = text[max(0, operator.start() - _MAX_TARGET_LENGTH) : operator.start()]
        if operator[0] == ">":
            target = _REVERSED_TAG.match(lhs[::-1])
        else:
            target = _REVERSED_NAME.match(_STRING_TYPE.sub("", lhs.rstrip(" \t"))[::-1])
        if target:
            assignment = Assignment(target[1][::-1].lstrip("-"))
            _parse_value(text, operator.end(), assignment, constants)
            constants[assignment.target] = assignment
            yield assignment


def name_sensitivity(name: str) -> float:
    """Score from 0 to 1 how likely a name is to hold a secret, regardless of its case style."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in METADATA_WORDS or "public" in words:
        return 0.0
    if "key" in words and not KEY_KINDS.isdisjoint(words):
        return 1.0
    return max(SENSITIVE_WORDS.get(word, 0.0) for word in words)


def _parse_value(
    text: str, position: int, assignment: Assignment, constants: dict[str, Assignment]
) -> None:
    while term := _TERM.match(text, position):
        if term["bare"] in constants:
            assignment.add_source(constants[term["bare"]])
        else:
            assignment.quoted |= term["bare"] is None
            start, end = term.span("bare" if term["bare"] else "string")
            pattern = (
                _FORMAT_INTERPOLATION
                if "f" in (term["prefix"] or "")
                else _INTERPOLATION
            )
            literal_start = start
            for interpolation in pattern.finditer(text[start:end]):
                assignment.add_literal(
                    text, literal_start, start + interpolation.start()
                )
                literal_start = start + interpolation.end()
                if source := constants.get(interpolation[interpolation.lastindex]):
                    assignment.add_source(source)
            assignment.add_literal(text, literal_start, end)
        if not (concatenation := _CONCATENATION.match(text, term.end())):
            return
        position = concatenation.end()


def _value_plausibility(value: Assignment) -> float:
    """Score from 0 to 1 how much a value resembles a secret rather than prose, code or a config setting."""
    if value.length < MIN_LENGTH:
        return 0.0
    char_classes = {(c.islower(), c.isupper(), c.isdigit()) for c in value.characters}
    diversity = min(1.0, 0.3 + len(char_classes) / 10 + len(value.characters) / 32)
    is_prose_like = all(c.isalpha() or c in " _.,:!?-" for c in value.characters)
    return diversity * (
        0.4 if is_prose_like and (" " in value.characters or not value.quoted) else 1.0
    )
