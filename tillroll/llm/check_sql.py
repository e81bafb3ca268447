"""DuckDB reference queries that define each corpus job's expected output independently of the Spark code."""

from importlib.resources import files


def load_corpus_statement(name: str) -> str:
    """Load the query in ``sql/<name>.sql``, which reads the corpus tables as views."""
    return (files("tillroll.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
