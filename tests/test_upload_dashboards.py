"""Automatic dashboards of uploaded files, planned per file from their own columns."""

from tablero.plans import jobs
from tablero.plans import upload_dashboards as ud

FILES_DDL = "file_id bigint, dataset string, file_name string, formato string, contenido binary"


def test_dashboards_for_two_files(spark):
    # Made-up uploads: a sales CSV with a channel and a date, and a one-column CSV.
    lines = ["fecha,canal,total"]
    for i in range(40):
        lines.append(f"2024-0{1 + i % 3}-1{i % 9},{['web', 'tienda', 'app'][i % 3]},{i * 1.5 + (i % 4)}")
    sales_csv = "\n".join(lines).encode()
    files = spark.createDataFrame([(1, "d", "ventas.csv", "csv", bytearray(sales_csv)),
                                   (2, "d", "solo.csv", "csv", bytearray(b"x\n1\n2\n"))], FILES_DDL)
    res = jobs.ingest_uploads(files)
    mains = ud.main_tables(res.summary)
    specs = ud.plan_all(spark, res.cells, mains)
    plan = {(r["file_id"], r["position"]): (r["kind"], r["chart_type"]) for r in specs.collect()}
    assert plan[(1, 1)] == ("distribution", "pie")
    assert plan[(1, 2)] == ("monthly_trend", "line")
    assert (2, 1) not in plan
    points = ud.chart_points(res.cells, mains, specs)
    pie = sorted((r["label"], r["value"]) for r in points.where("file_id = 1 AND position = 1").collect())
    assert pie == [("app", 13.0), ("tienda", 13.0), ("web", 14.0)]
    line = [r["label"] for r in points.where("file_id = 1 AND position = 2").orderBy("point").collect()]
    assert line == ["2024-01", "2024-02", "2024-03"]
    heads = {r["position"]: r["headline"] for r in ud.chart_headlines(points, specs)
             .where("file_id = 1").collect()}
    assert heads[1].startswith("web leads")
