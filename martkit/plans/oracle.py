"""Independent reference SQL for DuckDB, one file per job in ``sql/``.

A job's file is a plain ``SELECT`` over the raw tables and the model names of
``star_schema_models.sql`` (or ``usage_models.sql``), which are prepended as
common table expressions.  Tests run the result over the same Parquet tables
and compare it with the Spark job.  The item and order fact have hand-computed
answers instead of SQL; reports on them are compared over the facts' own rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_PRELUDES = ("star_schema_models.sql", "usage_models.sql")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.name not in _PRELUDES)


def reference_sql(name: str) -> str:
    """Full DuckDB SQL of job ``name``: the model expressions, then its SELECT."""
    return with_models((SQL_DIR / f"{name}.sql").read_text())


def with_models(body: str) -> str:
    """DuckDB SQL of a ``SELECT`` over the model names, with the model
    expressions prepended."""
    ctes = [
        (SQL_DIR / p).read_text().strip()
        for p in _PRELUDES
        if (SQL_DIR / p).exists()
    ]
    ctes = [
        "\n".join(line for line in c.splitlines() if not line.lstrip().startswith("--"))
        for c in ctes
    ]
    stripped = body.lstrip()
    if stripped[:4].upper() == "WITH":
        # The job's own expressions continue the shared list.
        body = ",\n" + stripped[4:].lstrip()
    return "WITH " + ",\n".join(ctes) + "\n" + body
