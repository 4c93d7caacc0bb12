"""DuckDB SQL that states the result of the deterministic jobs.

Each ``sql/<job>.sql`` file computes what the job of that name returns,
over views named after the tables.  Shared blocks live in
``sql/<name>.part.sql`` and are spliced in where a file says ``{{name}}``.
Jobs whose result is open by design (random-looking but reproducible
splits, trained weights, approximate sketches) have no SQL; their tests
check laws and brute-force versions instead.
"""

from __future__ import annotations

import re
from importlib import resources

_PART = re.compile(r"\{\{(\w+)\}\}")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath("sql", name).read_text(encoding="utf-8")


def _expand(text: str) -> str:
    return _PART.sub(lambda m: _expand(_read(f"{m.group(1)}.part.sql")).strip(), text)


def load() -> dict[str, str]:
    out = {}
    for entry in sorted(resources.files(__package__).joinpath("sql").iterdir(),
                        key=lambda p: p.name):
        n = entry.name
        if n.endswith(".sql") and not n.endswith(".part.sql"):
            out[n[:-4]] = _expand(entry.read_text(encoding="utf-8"))
    return out


ORACLES = load()
