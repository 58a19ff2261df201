"""Jobs: the ratings load, the insurance load and their diagnostics.

Each job is a composition of operators that reads tables, writes the layered
tables of a :class:`strata.sources.warehouse.Warehouse` and returns DataFrames
read back from them. The functions named after a report take ``(spark,
folder)``: the session and the folder holding the input tables.
"""

from importlib import resources


def sql_text(name: str) -> str:
    """The SQL statement ``sql/<name>.sql`` that states what a report returns.

    Each statement reads the input tables by name (rating_rows, rating_core,
    insurance_lines, file_notices, insurance_core) and is used to check the
    DataFrame implementation against an independent SQL engine.
    """
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text()
