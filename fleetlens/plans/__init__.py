"""Jobs over a folder of exported and landed tables: each takes (spark, root).

Some jobs have a reference SQL statement beside them (``<job>.sql``), written
for DuckDB over the same tables registered as views; tests compare the Spark
job with it.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


_INCLUDE = re.compile(r"@@(\w+)@@")


def reference_sql(name: str) -> str:
    """The reference SQL written for job ``name``; ``@@other@@`` in it stands
    for the reference SQL of job ``other``, placed as a subquery."""
    text = (_HERE / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "\n" + reference_sql(m.group(1)) + "\n", text)


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
