"""DuckDB SQL stating the expected result of the jobs that have a fixed one.

Each query is a ``.sql`` file beside this module, named after the job, over
the landed tables registered as views under their own names, with the jobs'
default parameters.  Tests run the job and the SQL and compare the rows.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent / "sql"

# Streaming jobs whose final result is, by definition, that of a batch job.
SAME_RESULT = {
    "stream_traffic_metrics": "daily_traffic_metrics",
    "stream_scan_articles": "scan_articles",
    "stream_article_dedup": "dedup_articles",
}


def query(name: str) -> str:
    return (_HERE / f"{SAME_RESULT.get(name, name)}.sql").read_text(encoding="utf-8")


def all_queries() -> dict[str, str]:
    found = {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
    found.update({name: found[batch] for name, batch in SAME_RESULT.items()})
    return found
