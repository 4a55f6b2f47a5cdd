"""DuckDB statements of job rules, kept beside the jobs as ``.sql`` files and composed over shared views.

Tests run a job and its statement over the same tables and compare the rows; the statements are a second, plain
SQL description of each rule.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def sql_text(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def compose(name: str, **views: str) -> str:
    """The statement ``name`` with the named statements available to it as views (later ones may use earlier)."""
    if not views:
        return sql_text(name)
    defs = ",\n".join(f"{view} AS (\n{sql_text(src)}\n)" for view, src in views.items())
    return f"WITH {defs}\nSELECT * FROM (\n{sql_text(name)}\n) AS result"


def renamed(name: str, tables: dict[str, str]) -> str:
    """The statement ``name`` reading other tables: each ``FROM old`` becomes ``FROM new``."""
    text = sql_text(name)
    for old, new in tables.items():
        text = text.replace(f"FROM {old}\n", f"FROM {new}\n").replace(f"FROM {old} ", f"FROM {new} ")
    return text


def compose_texts(final: str, views: list[tuple[str, str]]) -> str:
    """``final`` with each (view name, statement text) pair available to it, in order."""
    defs = ",\n".join(f"{view} AS (\n{text}\n)" for view, text in views)
    return f"WITH {defs}\nSELECT * FROM (\n{final}\n) AS result"


def publish_catalog_index_sql(cutoff: str = "20230101") -> str:
    """The catalog index merge as SQL: the old build (listings fetched before ``cutoff``) against the new one."""
    old_wide = f"SELECT * FROM listings_wide WHERE substr(id, 1, 8) < '{cutoff}'"
    old_narrow = f"SELECT * FROM listings_narrow WHERE substr(id, 1, 8) < '{cutoff}'"
    views = [
        ("old_wide", old_wide),
        ("old_narrow", old_narrow),
        ("old_clean", renamed("clean_listings", {"listings_wide": "old_wide", "listings_narrow": "old_narrow"})),
        ("new_clean", sql_text("clean_listings")),
        ("old_catalog", renamed("cheapest_offer_catalog", {"clean_listings": "old_clean"})),
        ("new_catalog", renamed("cheapest_offer_catalog", {"clean_listings": "new_clean"})),
    ]
    return compose_texts(sql_text("publish_catalog_index"), views)
