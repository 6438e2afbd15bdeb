"""Chat template that escapes message content to prevent delimiter injection.

Control strings in a message are escaped by inserting a backslash after the first character, even if
backslashes are already present there. Escaping is reversible and leaves all other text unchanged.
"""

import re
from collections.abc import Iterator

from cardwatch.llm.chat_layouts import ASSISTANT, SYSTEM, USER, Turn

BEGIN, END = "<s>", "</s>"
# Opening and closing delimiters by role. Other roles wrap their name in `ROLE_NAME_DELIMITERS` and close with `END`.
TURN_DELIMITERS = {
    SYSTEM: ("[SYSTEM]", "[/SYSTEM]"),
    USER: ("[INST]", "[/INST]"),
    ASSISTANT: ("[REPLY]", END),
}
ROLE_NAME_DELIMITERS = "[ROLE]", "[/ROLE]"
CONTROL_STRINGS = sorted(
    {
        BEGIN,
        *ROLE_NAME_DELIMITERS,
        *[token for tokens in TURN_DELIMITERS.values() for token in tokens],
    }
)

_CONTROL_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_STRINGS))})")
_ESCAPABLE_PATTERN = re.compile(
    "|".join(
        rf"{re.escape(token[0])}\\*{re.escape(token[1:])}" for token in CONTROL_STRINGS
    )
)
_ROLE_BY_OPENING_DELIMITER = {
    opening: role for role, (opening, _) in TURN_DELIMITERS.items()
}


def escape(text: str) -> str:
    return _ESCAPABLE_PATTERN.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)


def unescape(text: str) -> str:
    return _ESCAPABLE_PATTERN.sub(lambda match: match[0].replace("\\", "", 1), text)


def render_turn(role: str, text: str) -> tuple[str, str, str]:
    """Return a turn's opening delimiter, escaped message and closing delimiter."""
    opening, closing = TURN_DELIMITERS.get(role) or (
        escape(role).join(ROLE_NAME_DELIMITERS),
        END,
    )
    return opening, escape(text), closing


def parse_turns(formatted_text: str) -> Iterator[Turn]:
    """Parse formatted text back into the exact original turns."""
    parts = _CONTROL_PATTERN.split(formatted_text)
    role_name = ""
    for token, content in zip(parts[1::2], parts[2::2], strict=True):
        if token == ROLE_NAME_DELIMITERS[0]:
            role_name = unescape(content)
        elif token == ROLE_NAME_DELIMITERS[1] or token in _ROLE_BY_OPENING_DELIMITER:
            yield _ROLE_BY_OPENING_DELIMITER.get(token, role_name), unescape(content)
