"""Reference SQL for the report jobs, in a portable dialect (DuckDB, Postgres-like).

Each ``<name>.sql`` states independently what job ``<name>`` returns, over
the stored tables registered as views under their own names.  Tests run it
in an embedded DuckDB and compare with the Spark job.  A file may include
the shared ledger definition with the marker ``/*LEDGER*/`` and the shared
export-row parsing with ``/*SHEET*/``.
"""

from __future__ import annotations

from importlib import resources


def _text(file: str) -> str:
    return resources.files(__name__).joinpath(file).read_text(encoding="utf-8")


def load_sql(name: str) -> str:
    """The reference SQL of one job, with shared definitions inlined."""
    body = _text(f"{name}.sql")
    body = body.replace("/*LEDGER*/", _text("_ledger.sql").strip())
    return body.replace("/*SHEET*/", _text("_sheet.sql").strip())


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))
