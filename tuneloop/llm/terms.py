"""Terms of a text: runs of digits, letters and anything beyond ASCII, with A-Z lower-cased."""

from __future__ import annotations

import re

TERM = re.compile(rb"[0-9a-z\x80-\xff]+")


def terms_of(text: str) -> list[bytes]:
    """All terms of a text in order, as UTF-8."""
    return TERM.findall(text.encode().lower())
