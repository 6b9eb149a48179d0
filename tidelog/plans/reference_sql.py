"""Reference SQL that states what some jobs return, for checking them in another engine.

Each statement reads the tables by name (``topic_records``, ``committed_offsets``
and so on) and lives in ``sql/<job>.sql`` beside the jobs.  Jobs whose results
carry raw bytes, random names or decoded JSON have no statement; their tests
compare against brute-force versions instead.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    folder = resources.files("tidelog.plans") / "sql"
    return {
        f.name[: -len(".sql")]: f.read_text()
        for f in folder.iterdir()
        if f.name.endswith(".sql")
    }
