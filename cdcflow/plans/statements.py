"""Plain-SQL statements of what some jobs return, for checking them.

Each ``sql/<name>.sql`` file states a job's result in DuckDB SQL over the
tables registered as views under their own names.  Shared bases
(``valid_*_events``, ``newest_*_events``) are written once and put in
front of a statement as common table expressions when it refers to them.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_DIR = Path(__file__).with_name("sql")
_BASES = ("valid_users_events", "valid_product_events", "newest_users_events", "newest_product_events")


def _strip(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


@lru_cache(maxsize=None)
def raw(name: str) -> str:
    return _strip((_DIR / f"{name}.sql").read_text())


def names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql") if p.stem not in _BASES)


def statement(name: str) -> str:
    """The full statement for ``name`` with the shared bases it uses inlined."""
    body = raw(name)
    used: set[str] = set()
    todo = [body]
    while todo:
        text = todo.pop()
        for b in _BASES:
            if b not in used and re.search(rf"\b{b}\b", text):
                used.add(b)
                todo.append(raw(b))
    used = [b for b in _BASES if b in used]
    if not used:
        return body
    ctes = ",\n".join(f"{b} AS (\n{raw(b)}\n)" for b in used)
    if re.match(r"(?is)^\s*WITH\s+RECURSIVE\b", body):
        return "WITH RECURSIVE " + ctes + ",\n" + re.sub(r"(?is)^\s*WITH\s+RECURSIVE\b", "", body, count=1)
    if re.match(r"(?is)^\s*WITH\b", body):
        return "WITH " + ctes + ",\n" + re.sub(r"(?is)^\s*WITH\b", "", body, count=1)
    return "WITH " + ctes + "\n" + body
