"""Reference SQL for jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes the same rows as the job of that name,
written independently and in a deliberately different form (explicit
``EXISTS`` steps, literal ``OR`` joins, per-slice filters), over views named
after the landed tables. Shared steps live in ``sql/parts`` and are inlined as
common table expressions where a file declares ``-- uses: <part>, ...`` on its
first line, so every returned text stands alone.
"""

from __future__ import annotations

from importlib import resources

_USES = "-- uses:"


def _parts() -> dict[str, str]:
    folder = resources.files("ledgermatch.plans") / "sql" / "parts"
    return {e.name[:-4]: e.read_text() for e in folder.iterdir() if e.name.endswith(".sql")}


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if not first.startswith(_USES):
        return []
    return [u.strip() for u in first[len(_USES):].split(",") if u.strip()]


def _inline(text: str, parts: dict[str, str]) -> str:
    ordered: list[str] = []

    def visit(name: str) -> None:
        for dep in _uses(parts[name]):
            visit(dep)
        if name not in ordered:
            ordered.append(name)

    for name in _uses(text):
        visit(name)
    if not ordered:
        return text
    ctes = ",\n".join(f"{name} AS (\n{parts[name]}\n)" for name in ordered)
    lines = text.strip().splitlines()
    while lines and lines[0].lstrip().startswith("--"):
        lines.pop(0)
    body = "\n".join(lines)
    if body.upper().startswith("WITH RECURSIVE"):
        return f"WITH RECURSIVE {ctes},\n{body[len('WITH RECURSIVE'):].lstrip()}"
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def with_parts(text: str) -> str:
    """``text`` with the shared steps that its first line names."""
    return _inline(text, _parts())


def reference_sql() -> dict[str, str]:
    """Job name -> self-contained SQL text."""
    folder = resources.files("ledgermatch.plans") / "sql"
    parts = _parts()
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = _inline(entry.read_text(), parts)
    return out
