"""Helpers shared by the operators that read whole texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

# Texts that one step holds in memory together; a longer text forms a step of its own.
STEP_CHARS = 1_000_000


def steps(texts: Iterable[str | None], chars: int = STEP_CHARS) -> Iterator[list[str]]:
    """Cut a batch of texts into lists of about ``chars`` characters, null as empty."""
    held, size = [], 0
    for text in texts:
        text = text or ""
        if held and size + len(text) > chars:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def words_of(text: str) -> list[bytes]:
    """The runs of characters between ASCII white space (``[^\\x20\\x09-\\x0D]+``) in UTF-8."""
    return text.encode("utf-8", "surrogatepass").split()
