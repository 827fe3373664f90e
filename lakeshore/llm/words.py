"""Words as the text operators count them: runs of anything but ASCII white space."""

from __future__ import annotations

SPACES = " \t\n\v\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8; NULL has none.  ``bytes.split`` cuts at
    exactly the six ASCII spaces, ``str.split`` would cut at more."""
    return text.encode("utf-8", "surrogatepass").split() if text else []
