"""Reference SQL (DuckDB dialect) that states what a query returns.

Each `<name>.sql` file lies beside the code of its query. A first line
`-- uses: a, b` names shared CTE files to put in front of it. Tests run the
composed text on DuckDB over the same Parquet tables, registered as views
under their table names, and compare the result with the Spark query.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ["deedline.operators", "deedline.sources", "deedline.plans"]


def _read(name: str) -> str:
    for package in _PACKAGES:
        path = resources.files(package).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text()
    raise KeyError(f"no reference SQL named {name}")


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- uses:"):
        return [u.strip() for u in first[len("-- uses:") :].split(",") if u.strip()]
    return []


def reference_sql(name: str, **params: str) -> str:
    """The full SQL text of `name`, with its shared CTEs in front.

    `params` fill `{placeholders}` written as `:name` in the text.
    """
    parts: list[str] = []
    seen: set[str] = set()

    def add(n: str) -> None:
        if n in seen:
            return
        seen.add(n)
        text = _read(n)
        for dep in _uses(text):
            add(dep)
        parts.append(text)

    add(name)
    # Only the first part opens the WITH clause; later ones continue it.
    for i in range(1, len(parts)):
        lines = parts[i].splitlines()
        for j, line in enumerate(lines):
            if line.startswith("--") or not line.strip():
                continue
            if line.startswith("WITH "):
                lines[j] = ", " + line[len("WITH ") :]
            break
        parts[i] = "\n".join(lines)
    sql = "\n".join(parts)
    for key, value in params.items():
        sql = sql.replace(f":{key}", value)
    return sql


def available() -> list[str]:
    names = []
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                names.append(entry.name[:-4])
    return sorted(names)
