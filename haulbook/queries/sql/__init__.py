"""What the queries return, stated plainly in DuckDB's SQL over the input tables. The tests compare the two.

A file may start with `-- uses: a, b as c` to read other files as if they were tables. An alias takes the
place of the input table of that name for everything that follows it. Ids that a query is free to choose
are left out.
"""

from __future__ import annotations

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def statement(name: str) -> str:
    """The SQL of `<name>.sql` as one self-contained statement."""
    return build_standalone_sql(name, _read(name))


def build_standalone_sql(name: str, text: str) -> str:
    """A statement that defines everything that the text uses, then the text as `name`, and selects from that."""
    parts: dict[str, str] = {}
    _collect_dependencies(name, text, parts)
    definitions = ",\n".join(f"{part} AS (\n{body})" for part, body in parts.items())
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, text: str, parts: dict[str, str]) -> None:
    if text.startswith(_USES_DIRECTIVE):
        for entry in text.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(","):
            used, _, alias = entry.strip().partition(" as ")
            _collect_dependencies(used, _read(used), parts)
            if alias:
                parts[alias] = f"SELECT * FROM {used}\n"
    parts[name] = text


def _read(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
