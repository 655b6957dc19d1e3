"""SQL statements of what some jobs return, kept beside the jobs as ``.sql`` files.

They state a job's result over the same tables registered as views, and serve
as an independent check of the DataFrame code.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


_INCLUDE = re.compile(r"@([a-z_]+)@")


def statement(name: str) -> str:
    """The SQL text stored as ``{name}.sql`` beside the jobs.

    ``@other@`` inside a statement stands for the statement ``other`` as a
    subquery, so derived results reuse the SQL they build on.
    """
    text = (_HERE / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(" + statement(m.group(1)) + ")", text)


def available() -> list[str]:
    """Names of all stored statements."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
