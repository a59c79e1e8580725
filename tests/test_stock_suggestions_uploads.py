"""Stock before a sale, suggested cleaning plans and sales out of uploaded files."""

import datetime as dt
import random
import re
from collections import Counter
from decimal import Decimal

from helpers import duck_rows, rows_of, same

from tablero.operators.asof import with_last_before
from tablero.plans.cleaning import apply_plan
from tablero.plans.jobs import uploaded_tables
from tablero.plans.suggestions import column_findings, draft_plan, needed_operations
from tablero.plans.upload_tables import load_tables
from tablero.queries import table_jobs
from tablero.sources.storage import TableStore
from tablero.sources.tables import read_table


def test_oversold_stock_matches_sql(spark, sf001):
    assert same(rows_of(table_jobs.oversold_stock(spark, sf001)), duck_rows(sf001, table_jobs.OVERSOLD_STOCK_SQL))


def test_last_state_before_each_event(spark):
    rng = random.Random(5)

    def row(i):
        day = rng.choice([None, *[dt.date(2024, 1, 1) + dt.timedelta(days=17 * n) for n in range(12)]])
        return rng.choice(["hot", "hot", "hot", "b", None]), rng.choice([1, 2, None]), day, rng.randrange(3), rng.choice([None, i])

    events, states = [row(i) for i in range(150)], [row(i) for i in range(60)]
    events += events[:20]
    kind = "state string, part int, at date, version int, event int"
    found = with_last_before(spark.createDataFrame(events, kind).withColumnRenamed("state", "shop"),
                             spark.createDataFrame([(*s, i) for i, s in enumerate(states)], kind + ", id int").withColumnRenamed("state", "shop"),
                             ["shop", "part"], "at", newest=["version", "id"])
    expected = Counter()
    for e in events:
        if None not in e[:3]:
            earlier = [(s[2], s[3], i) for i, s in enumerate(states) if s[:2] == e[:2] and s[2] is not None and s[2] < e[2]]
            if earlier:
                expected[(*e, max(earlier)[2])] += 1
    assert expected and Counter((*r[:5], r["state"]["id"]) for r in found.collect()) == expected
    empty = spark.createDataFrame([], kind + ", id int").withColumnRenamed("state", "shop")
    assert with_last_before(empty, empty, ["shop"], "at").count() == 0


def test_plans_drafted_for_whole_tables_can_be_applied(spark, sf001):
    for name in ("turnos", "inventario"):
        table = read_table(spark, sf001, name)
        cleaned = apply_plan(table, draft_plan(column_findings(table).collect(), table.schema))
        assert {r.operation for r in needed_operations(column_findings(cleaned)).collect()} <= {"cast"}
        assert cleaned.count() == table.count()


def test_files_load_whole_or_not_at_all(spark, tmp_dir):
    # Made-up files, some of them broken on purpose.
    ddl = "CREATE TABLE \"stock-é 1\" (n INT, p NUMERIC(10,2), d DATE);\nINSERT INTO \"stock-é 1\" VALUES "
    files = {
        1: ("a.csv", "csv", "x,y,z\n1.5,á,\n1.50,Á,\n-2\n"), 2: ("empty.csv", "csv", ""), 3: ("open.csv", "csv", 'x,y\n1,"2\n3,4\n'),
        4: ("long.csv", "csv", "x\n1,2\n"), 5: ("b.sql", "sql", ddl + "(1, 2.50, '2024-01-02'), (1, 2.5, NULL);\nCREATE TABLE nada (k INT, t TEXT);"),
        6: ("c.sql", "sql", ddl + "(1, 2, '2024-02-30');"), 7: ("d.sql", "sql", ddl + "(1, 2, NULL, 4);"), 8: ("e.xlsx", "xlsx", "no workbook"),
        9: ("quoted.csv", "csv", 'x\n"1\n2"'), 10: ("f.sql", "sql", ddl + "('many', 2, NULL);"), 11: ("header.csv", "csv", "x,y"),
    }
    rows = [(i, "shop", name, kind, body.encode()) for i, (name, kind, body) in files.items()]
    store = TableStore(spark, tmp_dir)
    found = load_tables(spark.createDataFrame(rows, "file_id long, dataset string, file_name string, formato string, contenido binary"), store).collect()
    assert {r.file_id for r in found if r.status == "rejected"} == {2, 3, 4, 6, 7, 8, 10}
    assert {r.file_id for r in store.read("upload_quarantine").where("error is not null").collect()} == {2, 3, 4, 6, 7, 8, 10}
    assert {tuple(r)[:1] + tuple(r)[2:] for r in found if r.status == "ok"} == {
        (1, "a", "x", "double", 3, 3, 2, 1.0), (1, "a", "y", "string", 3, 2, 2, None), (1, "a", "z", "double", 3, 0, 0, None),
        (5, "stock-é 1", "n", "int", 2, 2, 1, 2.0), (5, "stock-é 1", "p", "decimal(10,2)", 2, 2, 1, 5.0), (5, "stock-é 1", "d", "date", 2, 1, 1, None),
        (5, "nada", "k", "int", 0, 0, 0, None), (5, "nada", "t", "string", 0, 0, 0, None),
        (9, "quoted", "x", "string", 1, 1, 1, None), (11, "header", "x", "double", 0, 0, 0, None), (11, "header", "y", "double", 0, 0, 0, None)}
    tables = uploaded_tables(store, "shop")
    assert set(tables) == {"a", "stock-é 1", "nada", "quoted", "header"}
    assert tables["nada"].count() == 0 and tables["nada"].columns == ["row_no", "k", "t"]
    assert sorted(map(tuple, tables["stock-é 1"].collect())) == [(1, 1, Decimal("2.50"), dt.date(2024, 1, 2)), (2, 1, Decimal("2.50"), None)]
