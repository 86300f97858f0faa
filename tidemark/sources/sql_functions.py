"""Time travel in SQL: table functions over a versioned table.

After ``register(t, "employee")`` a session can ask, for example,
``SELECT * FROM employee_as_of(TIMESTAMP_NTZ'2023-06-30 12:00:00')`` and join the
result like any table. The functions are plain SQL over two views, so the
optimizer sees through them: period filters reach the scans, and stored history
is pruned by month.
"""

from __future__ import annotations

from tidemark.model import MONTH, Versioned

#: For each function its arguments, which versions it returns, and the instant
#: before which none of them ends.
READS = [
    ("as_of", "x", "{start} <= {x} AND {end} > {x}", "{x}"),
    ("just_before", "x", "{start} < {x} AND {end} >= {x}", "{x}"),
    ("between", "a b", "{start} <= {b} AND {end} > {a}", "{a}"),
    ("from_to", "a b", "{start} < {b} AND {end} > {a}", "{a}"),
    ("contained_in", "a b", "{start} >= {a} AND {end} <= {b}", "{a}"),
    ("all_versions", "", "true", None),
]


def register(t: Versioned, name: str) -> list[str]:
    """Make the time-travel reads of ``t`` available to SQL as ``<name>_as_of``
    and so on, for this session; returns the functions' names. They read the
    views ``<name>_current_versions`` and ``<name>_history_versions``.
    Registering a name again replaces it."""
    spark = t.current.sparkSession
    views = [f"{name}_current_versions", f"{name}_history_versions"]
    t.current.createOrReplaceTempView(views[0])
    t.history.createOrReplaceTempView(views[1])
    period = dict(zip(("start", "end"), (f"`{c}`" for c in t.spec.period)))
    columns = ", ".join(f"`{c}`" for c in t.current.columns)
    typed = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in t.current.schema)
    made = []
    for read, arguments, condition, earliest in READS:
        function = f"{name}_{read}"
        values = {a: f"{function}.{a}" for a in arguments.split()}
        month = "true"
        if earliest and MONTH in t.history.columns:
            month = f"{MONTH} >= date_format({earliest.format(**values)}, 'yyyy-MM')"
        spark.sql(
            f"""CREATE OR REPLACE TEMPORARY FUNCTION {function}({", ".join(f"{a} TIMESTAMP_NTZ" for a in values)})
            RETURNS TABLE ({typed}) RETURN SELECT {"" if t.clean else "DISTINCT"} {columns} FROM (
              SELECT {columns} FROM {views[0]} UNION ALL SELECT {columns} FROM {views[1]} WHERE {month})
            WHERE {period["start"]} < {period["end"]} AND {condition.format(**period, **values)}"""
        )
        made.append(function)
    return made
