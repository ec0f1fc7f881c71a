"""Independent reference implementations of the plans in DuckDB SQL. Tests compare both on the same input tables.

Each `.sql` file is named after its plan. `$name` expands to `parts/name.sql` or to another plan's statement.
The SQL favours readability over performance and uses exact 128-bit integer arithmetic, which is sufficient
for typical rates; extreme rates are tested against fractions instead.
"""

from pathlib import Path
from string import Template

_SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    """Return the sorted names of the plans that have a reference SQL statement."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_statement(name: str) -> str:
    """Load the SQL for a plan or shared fragment, expanding placeholders recursively."""
    (path,) = _SQL_DIR.rglob(f"{name}.sql")
    template = Template(path.read_text())
    return template.substitute(
        {part: load_statement(part) for part in template.get_identifiers()}
    )
