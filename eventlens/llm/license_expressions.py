"""SPDX licence expressions such as ``(MIT OR GPL-2.0+ WITH Classpath-exception-2.0) AND CC-BY-4.0``."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

UNKNOWN = "unknown"

# Reuse restriction score for each license family, from 0 (unrestricted) to 1 (no permission granted).
RESTRICTION_SCORES = {
    "public-domain": 0.0,
    "apache": 0.2,
    "bsd": 0.2,
    "isc": 0.2,
    "mit": 0.2,
    "zlib": 0.2,
    "cc-by": 0.3,
    "epl": 0.5,
    "lgpl": 0.5,
    "mpl": 0.5,
    "cc-by-sa": 0.6,
    "gfdl": 0.6,
    "gpl": 0.7,
    "agpl": 0.8,
    "cc-by-nc": 0.9,
    "cc-by-nd": 0.9,
    UNKNOWN: 0.9,
    "proprietary": 1.0,
}
# Identifier prefixes that differ from their family name.
_FAMILY_ALIASES = {"0bsd": "bsd", "cc0": "public-domain", "unlicense": "public-domain"}
# These families are scored as weak copyleft when they carry an exception, such as a linking exception.
_STRONG_COPYLEFT = {"gpl", "agpl"}

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")


@dataclass(frozen=True)
class LicenseTerms:
    """The license families in an expression and the restriction score of its most permissive option."""

    families: frozenset[str]
    restriction: float


def evaluate_expression(text: str, start: int = 0) -> LicenseTerms:
    """Evaluate the lowercase SPDX expression at offset ``start``. Malformed expressions resolve to ``unknown``.

    ``or`` takes the lower restriction score and ``and`` takes the higher. Parsing stops at the end of the line, or
    when a complete expression is followed by anything other than an operator, such as a comment terminator.
    """
    stack: list[str | LicenseTerms] = []
    try:
        for token in _to_postfix(_tokens(text, start)):
            if token in _PRECEDENCE:
                right, left = stack.pop(), stack.pop()
                stack.append(_combine_terms(token, left, right))
            else:
                stack.append(token)
    except ValueError:
        return _resolve_terms(UNKNOWN)
    return _resolve_terms(stack.pop())


def _tokens(text: str, start: int) -> Iterator[str]:
    while match := _TOKEN.match(text, start):
        yield match[1]
        start = match.end()


def _to_postfix(tokens: Iterator[str]) -> Iterator[str]:
    """Convert infix tokens to postfix order using Dijkstra's shunting-yard algorithm."""
    operator_stack = []
    depth = 0
    expects_operand = True
    for token in tokens:
        if expects_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expects_operand and token != ")" and token not in _PRECEDENCE:
            yield token
            expects_operand = False
        elif not expects_operand and token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                yield operator_stack.pop()
            operator_stack.append(token)
            expects_operand = True
        elif not expects_operand and token == ")" and depth:
            yield from iter(operator_stack.pop, "(")
            depth -= 1
        else:
            break
    if expects_operand or depth:
        raise ValueError("The expression lacks a licence or a closing bracket")
    yield from reversed(operator_stack)


def _combine_terms(
    operator: str, left: str | LicenseTerms, right: str | LicenseTerms
) -> LicenseTerms:
    if operator == "with":
        if isinstance(left, LicenseTerms) or isinstance(right, LicenseTerms):
            raise ValueError("'with' joins one licence and one exception")
        terms = _resolve_terms(left)
        return (
            LicenseTerms(terms.families, RESTRICTION_SCORES["lgpl"])
            if terms.families <= _STRONG_COPYLEFT
            else terms
        )
    left = _resolve_terms(left)
    right = _resolve_terms(right)
    combine_scores = min if operator == "or" else max
    return LicenseTerms(
        left.families | right.families,
        combine_scores(left.restriction, right.restriction),
    )


def _resolve_terms(operand: str | LicenseTerms) -> LicenseTerms:
    """Resolve an identifier to its license family's terms by longest prefix match."""
    if isinstance(operand, LicenseTerms):
        return operand
    prefixes = (
        name
        for name in (*RESTRICTION_SCORES, *_FAMILY_ALIASES)
        if re.match(rf"{name}(?:v\d|[^a-z]|$)", operand)
    )
    longest_prefix = max(prefixes, key=len, default=UNKNOWN)
    family = _FAMILY_ALIASES.get(longest_prefix, longest_prefix)
    return LicenseTerms(frozenset([family]), RESTRICTION_SCORES[family])
