"""Licence expressions in SPDX syntax, such as ``(MIT OR GPL-2.0+ WITH Classpath-exception-2.0) AND CC0-1.0``."""

import re
from collections.abc import Mapping, Sequence

# How much each licence family restricts reuse, from 0 (unrestricted) to 1 (no reuse).
RESTRICTION_SCORES = {
    **dict.fromkeys(["0bsd", "cc0", "public-domain", "unlicense"], 0.0),
    **dict.fromkeys(["apache", "bsd", "bsl", "isc", "mit", "zlib"], 0.1),
    "cc-by": 0.2,
    **dict.fromkeys(["epl", "lgpl", "mpl"], 0.4),
    **dict.fromkeys(["cc-by-sa", "gfdl", "odbl"], 0.5),
    "gpl": 0.6,
    "agpl": 0.7,
    **dict.fromkeys(["cc-by-nc", "cc-by-nd"], 0.8),
    "cc-by-nc-nd": 0.9,
    "reserved": 1.0,
}
UNKNOWN_RESTRICTION_SCORE = 0.9

# A WITH exception grants extra permissions, so it scales the licence's restriction score by this factor.
_WITH_EXCEPTION_FACTOR = 0.75
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_IDENTIFIER = re.compile(r"[a-z0-9][a-z0-9.:-]*\+?")


def to_postfix(expression: str) -> list[str]:
    """Convert an expression to lowercase postfix tokens using the shunting-yard algorithm.

    ``with`` has the highest precedence and ``or`` the lowest. A malformed expression raises ``ValueError``.
    """
    tokens = re.findall(r"[()]|[^\s()]+", expression.lower())
    output = []
    operator_stack = []
    expects_operand = True
    for i, token in enumerate(tokens):
        previous = tokens[max(i - 2, 0) : i]
        if expects_operand and token == "(" and previous[-1:] != ["with"]:
            operator_stack.append(token)
        elif (
            expects_operand
            and token not in _PRECEDENCE
            and _IDENTIFIER.fullmatch(token)
        ):
            output.append(token)
            expects_operand = False
        elif not expects_operand and token == ")":
            while operator_stack and operator_stack[-1] != "(":
                output.append(operator_stack.pop())
            if not operator_stack:
                raise ValueError(f"Unmatched ')' in {expression!r}.")
            operator_stack.pop()
        elif (
            not expects_operand
            and token in _PRECEDENCE
            and not (token == "with" and {")", "with"} & set(previous))
        ):
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        else:
            raise ValueError(f"Unexpected {token!r} in {expression!r}.")
    if expects_operand or "(" in operator_stack:
        raise ValueError(f"{expression!r} is incomplete.")
    return output + operator_stack[::-1]


def extract_licences(postfix: Sequence[str]) -> set[str]:
    """Return the licence identifiers in a postfix expression, excluding exceptions."""
    return {
        token
        for token, next_token in zip(postfix, [*postfix[1:], ""])
        if next_token != "with"
    } - set(_PRECEDENCE)


def evaluate_restriction(
    postfix: Sequence[str], policy: Mapping[str, float] = RESTRICTION_SCORES
) -> float:
    """Compute an expression's restriction score: ``or`` takes the lower operand score and ``and`` the higher.

    Each licence is scored by the longest family prefix in ``policy`` that matches its identifier.
    """
    scores = []
    for token in postfix:
        if token in _PRECEDENCE:
            right, left = scores.pop(), scores.pop()
            scores.append(
                {
                    "or": min(left, right),
                    "and": max(left, right),
                    "with": left * _WITH_EXCEPTION_FACTOR,
                }[token]
            )
        else:
            families = [
                family
                for family in policy
                if f"{token.rstrip('+')}-".startswith(f"{family}-")
            ]
            scores.append(
                policy[max(families, key=len)]
                if families
                else UNKNOWN_RESTRICTION_SCORE
            )
    return scores.pop()
