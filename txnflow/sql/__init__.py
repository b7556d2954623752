"""DuckDB reference SQL for the jobs, used as an independent check of their results.

Each ``<job>.sql`` file states what the job of that name returns, over views
named after the stored tables. Files may name shared fragments as
``{fragment}``; :func:`reference_sql` substitutes the fragment files (those whose
names start with an underscore) before returning the text.
"""

from __future__ import annotations

from importlib import resources


def _texts() -> dict[str, str]:
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out


def reference_sql() -> dict[str, str]:
    """Query name -> complete DuckDB SQL text."""
    texts = _texts()
    fragments = {name[1:]: text.strip() for name, text in texts.items() if name.startswith("_")}
    out = {}
    for name, text in texts.items():
        if name.startswith("_"):
            continue
        for frag, body in fragments.items():
            text = text.replace("{" + frag + "}", body)
        out[name] = text.strip().rstrip(";")
    return out
