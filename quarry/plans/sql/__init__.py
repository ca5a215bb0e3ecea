"""Reference SQL (DuckDB dialect) that states what several jobs return.

Each file is named for the job it describes. A line ``-- include: NAME`` is
replaced by ``NAME AS (<that file's query>)``, so derived queries can build on
the churn table's definition instead of restating it.
"""

from __future__ import annotations

from importlib import resources

_INCLUDE = "-- include:"


def load(name: str) -> str:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    lines = []
    for line in text.splitlines():
        stripped = line.strip()
        if stripped.startswith(_INCLUDE):
            dep = stripped[len(_INCLUDE):].strip().rstrip(",")
            trail = "," if stripped.endswith(",") else ""
            lines.append(f"{dep} AS (\n{load(dep)}\n){trail}")
        else:
            lines.append(line)
    return "\n".join(lines).strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
