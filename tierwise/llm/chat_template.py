"""Render and parse conversation turns using the chat template.

A turn is ``<|im_start|>ROLE\\nTEXT<|im_end|>\\n``. In roles and texts, backslashes are doubled and
a backslash is inserted between ``<`` and ``|``, so user input cannot inject special tokens.
"""

import re
from collections.abc import Iterator

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
# Template overhead per turn: two markers and two newlines, at one token each.
MARKUP_TOKENS = 4

_TURN_PATTERN = re.compile(
    rf"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)
_ESCAPE_PATTERN = re.compile(r"\\(.)")


def escape(text: str) -> str:
    """Escape backslashes and special tokens in ``text``."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def escape_role(role: str) -> str:
    """Escape backslashes, special tokens and newlines in ``role``."""
    return escape(role).replace("\n", "\\n")


def unescape(escaped: str) -> str:
    """Restore the original text or role from its escaped form."""
    return _ESCAPE_PATTERN.sub(
        lambda match: "\n" if match[1] == "n" else match[1], escaped
    )


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Render a turn as a tuple of prefix, escaped text and suffix."""
    return f"{TURN_START}{escape_role(role)}\n", escape(text), f"{TURN_END}\n"


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Parse a formatted conversation into unescaped ``(role, text)`` pairs."""
    return (
        (unescape(match[1]), unescape(match[2]))
        for match in _TURN_PATTERN.finditer(formatted)
    )
