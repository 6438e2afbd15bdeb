"""Normalize chat records with different layouts into canonical turns using schema fingerprints.

A fingerprint is a hash of a record's field paths, such as `messages[].content`. A corpus has few
distinct fingerprints, so the layout is selected once per fingerprint and cached. Layouts are
declarative: add a `Layout` to support a new record format.
"""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import xxhash

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
# Role aliases used in public datasets. Other role names pass through unchanged.
ROLE_ALIASES = {
    "human": USER,
    "prompter": USER,
    "gpt": ASSISTANT,
    "bot": ASSISTANT,
    "model": ASSISTANT,
}

Turn = tuple[str, str]


@dataclass(frozen=True)
class TurnSpec:
    """Specification for extracting one turn from a record, or from each element of the list at `each`.

    Values at the `text` paths are joined with blank lines. The role comes from `role_field`, falling back to `role`.
    """

    text: tuple[str, ...]
    role: str = ""
    role_field: str = ""
    each: str = ""

    def paths(self, names: Sequence[str]) -> set[str]:
        return {f"{self.each}.{name}" if self.each else name for name in names if name}

    def read(self, record: Any) -> Iterator[Turn]:
        for item in _get_values_at_path(record, self.each):
            texts = [
                _to_valid_text(value)
                for path in self.text
                for value in _get_values_at_path(item, path)
                if _is_leaf(value)
            ]
            roles = (
                [
                    _to_valid_text(value)
                    for value in _get_values_at_path(item, self.role_field)
                ]
                if self.role_field
                else []
            )
            if texts or roles:
                role = roles[0] if roles else self.role
                yield ROLE_ALIASES.get(role, role), "\n\n".join(filter(None, texts))


@dataclass(frozen=True)
class Layout:
    name: str
    turns: tuple[TurnSpec, ...]

    def explains(self, paths: frozenset[str]) -> int:
        """Return the number of field paths this layout matches, or 0 if no text path matches."""
        text_paths = paths.intersection(
            set().union(*[spec.paths(spec.text) for spec in self.turns])
        )
        role_paths = paths.intersection(
            set().union(*[spec.paths([spec.role_field]) for spec in self.turns])
        )
        return len(text_paths) + len(role_paths) if text_paths else 0


SYSTEM_PROMPT_SPEC = TurnSpec(("system", "system_prompt"), SYSTEM)
LAYOUTS = (
    Layout(
        "messages",
        (
            SYSTEM_PROMPT_SPEC,
            TurnSpec(
                ("content", "content[].text"), role_field="role", each="messages[]"
            ),
        ),
    ),
    Layout(
        "conversations",
        (
            SYSTEM_PROMPT_SPEC,
            TurnSpec(("value",), role_field="from", each="conversations[]"),
        ),
    ),
    Layout(
        "contents",
        (
            SYSTEM_PROMPT_SPEC,
            TurnSpec(("parts[].text",), role_field="role", each="contents[]"),
        ),
    ),
    Layout(
        "instruction",
        (
            SYSTEM_PROMPT_SPEC,
            TurnSpec(("instruction", "input", "context"), USER),
            TurnSpec(("output", "response"), ASSISTANT),
        ),
    ),
    Layout(
        "prompt",
        (
            SYSTEM_PROMPT_SPEC,
            TurnSpec(("prompt", "question"), USER),
            TurnSpec(("completion", "response", "answer"), ASSISTANT),
        ),
    ),
    Layout("turn", (TurnSpec(("text", "content"), role_field="role"),)),
)


class RecordReader:
    """JSON record parser that caches the best-matching layout for each schema fingerprint."""

    MAX_FINGERPRINTS = 100_000

    def __init__(self, layouts: Sequence[Layout]):
        self.layouts = layouts
        self.chosen: dict[str, Layout | None] = {}

    def read(self, text: str | None) -> tuple[str, str | None, list[Turn]]:
        """Return the record's fingerprint, layout name (None if no layout matches) and turns."""
        try:
            record = json.loads(text or "null")
            paths = frozenset(_iter_field_paths(record))
        except (ValueError, RecursionError):
            record, paths = None, frozenset()
        fingerprint = xxhash.xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())
        if fingerprint not in self.chosen:
            if len(self.chosen) >= self.MAX_FINGERPRINTS:
                self.chosen.clear()
            candidates = [layout for layout in self.layouts if layout.explains(paths)]
            self.chosen[fingerprint] = max(
                candidates, key=lambda layout: layout.explains(paths), default=None
            )
        if layout := self.chosen[fingerprint]:
            return (
                fingerprint,
                layout.name,
                [turn for spec in layout.turns for turn in spec.read(record)],
            )
        return fingerprint, None, []


def _iter_field_paths(value: Any, path: str = "") -> Iterator[str]:
    if isinstance(value, dict):
        for name, child in value.items():
            yield from _iter_field_paths(child, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for child in value:
            yield from _iter_field_paths(child, f"{path}[]")
    elif value is not None:
        yield path


def _get_values_at_path(record: Any, path: str) -> list:
    """Return the non-null values at a field path."""
    values = [record]
    for segment in filter(None, path.split(".")):
        values = [
            item.get(segment.removesuffix("[]"))
            for item in values
            if isinstance(item, dict)
        ]
        if segment.endswith("[]"):
            values = [
                element for item in values if isinstance(item, list) for element in item
            ]
    return [item for item in values if item is not None]


def _is_leaf(value: Any) -> bool:
    return not isinstance(value, dict | list)


def _to_valid_text(value: Any) -> str:
    """Convert a value to a string, replacing unpaired surrogates, which JSON allows but UTF-8 cannot encode."""
    return (
        value.encode(errors="replace").decode()
        if isinstance(value, str)
        else json.dumps(value)
    )
