"""Loading and cleaning with options: order workbooks, role matching, cleaning steps, packs and named snapshots.

All workbooks and rows here are made up."""

import datetime as dt

import pytest

from chainlens import cli, jobs
from chainlens.operators.cleaning import CleanOptions, clean_table, cleaning_report
from chainlens.plans import packs
from chainlens.sources import catalog, sheets

STYLES = '<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/></cellXfs>'


def _text(t):
    return f'<c t="inlineStr"><is><t>{t}</t></is></c>'


def _number(n, style=0):
    return f'<c s="{style}"><v>{n}</v></c>'


def test_csv_files_as_people_export_them(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes('\ufeffsku,"Qty, units",sku,\r\n S1 ,"1\r\n2","say ""hi""\\",x\r\nN/A,,"\n",\r\n'.encode())
    (tmp_path / "b.CSV").write_text("note,sku\nn,S2,beyond\n\n,\n")
    (tmp_path / "c.csv").write_text("")
    rows = sheets.read_csv(spark, str(tmp_path)).drop("_path")
    assert set(rows.columns) == {"sku", "Qty, units", "sku.1", "column_4", "note", "column_3"}
    got = sorted((tuple(r[c] for c in ["sku", "Qty, units", "sku.1", "column_4", "note", "column_3"]) for r in rows.collect()), key=str)
    assert got == sorted([(" S1 ", "1\r\n2", 'say "hi"\\', "x", None, None), (None, None, "\n", None, None, None),
                          ("S2", None, None, None, "n", "beyond"), (None,) * 6], key=str)
    (tmp_path / "d.pdf").write_text("x")
    with pytest.raises(ValueError, match="d.pdf"):
        sheets.read_csv(spark, str(tmp_path))


ROWS = [("2024-01-05", "1,000", "a", 1.0), ("2024-01-05", "1,000", "a", 1.0), ("01/06/2024", "N/A", "b", None), ("soon", "7", None, 3.0)]


def test_cleaning_steps(spark):
    df = spark.createDataFrame(ROWS, "ship_date string, qty string, note string, cost double")
    cleaned = clean_table(df, CleanOptions(convert=True, drop_duplicates=True, missing="median_mode"))
    assert cleaned.columns == df.columns
    assert sorted(tuple(r) for r in cleaned.collect()) == [
        (dt.datetime(2024, 1, 5), 7.0, "a", 3.0), (dt.datetime(2024, 1, 5), 1000.0, "a", 1.0), (dt.datetime(2024, 1, 6), 503.5, "b", 2.0)]
    plain = clean_table(df, CleanOptions(convert=True))
    report = {r.column_name: tuple(r)[2:] for r in cleaning_report("t", df, plain).collect()}
    assert report == {"ship_date": (4, 4, 0, 1, None), "qty": (4, 4, 0, 1, 2007.0), "note": (4, 4, 1, 1, None), "cost": (4, 4, 1, 1, 5.0)}
    assert clean_table(df, CleanOptions(missing="drop")).count() == 2
    forward = clean_table(df.selectExpr("*", "cast(substr(ship_date, 4, 2) as string) as place").where("cost is null or note = 'a'").distinct(),
                          CleanOptions(missing="forward", order_by=("ship_date",)))
    assert {r.cost for r in forward.collect()} == {1.0}
    for wrong in ({"missing": "guess"}, {"missing": "forward"}):
        with pytest.raises(ValueError):
            CleanOptions(**wrong)


def test_tables_are_cleaned_as_their_options_say(spark, data_root):
    base = f"{data_root}/odd"
    report = {(r.table_name, r.column_name): r for r in jobs.clean_tables_run(spark, base).collect()}
    runs = spark.read.parquet(f"{base}/production_runs.parquet").toPandas()
    for c in runs.columns:
        r = report["production_runs", c]
        assert (r.rows_before, r.missing_before, r.rows_after, r.missing_after) == (len(runs), runs[c].isna().sum()) * 2
        assert r.total is None or r.total == pytest.approx(runs[c].sum())
    assert all(r.missing_after == 0 for (t, _), r in report.items() if t == "stock_lots")
    ships = spark.read.parquet(f"{base}/shipments.parquet")
    assert report["shipments", "freight_cost"].rows_after == ships.distinct().count()
    assert report["shipments", "freight_cost"].missing_after == 0


def test_parameters_of_packs(spark):
    made = lambda z=1.0, name="n": spark.createDataFrame([(float(z), name)], "z double, name string")
    operators = {"risk": (made, {"z": packs.total("z")}), "age": (made, {"rows": packs.count_true("z > 0")})}
    rows = packs.run_custom_pack({"risk": operators["risk"]}, {"risk": {"z": 2, "name": "pack"}}, {"risk": {"z": 3}}).collect()
    assert [tuple(r) for r in rows] == [("risk", 1, "z", 3.0)]
    assert packs.chosen_parameters(operators, {"risk": {"z": 2, "name": "p"}, "age": {}}, {"risk": {"z": 3}}) == {
        "risk": {"z": 3, "name": "p"}, "age": {}}
    for pack, choices in [({"other": {}}, {}), ({"risk": {"q": 1}}, {}), ({"risk": {}}, {"risk": {"q": 1}}), ({"risk": {}}, {"age": {}})]:
        with pytest.raises(ValueError):
            packs.chosen_parameters(operators, pack, choices)
    assert cli.parameters(["a.z=2.33", "a.as_of=2025-07-01", "b.n=3"]) == {"a": {"z": 2.33, "as_of": "2025-07-01"}, "b": {"n": 3}}
    with pytest.raises(ValueError):
        cli.parameters(["z=1"])


def test_snapshots_are_replaced_and_loaded(spark):
    first = spark.createDataFrame([(1, dt.datetime(2024, 1, 1))] * 2, "n int, at timestamp_ntz")
    second = spark.createDataFrame([("x",)], "other string")
    catalog.save(first, "named_tables", " My table (1) ")
    catalog.save(first, "named_tables", "Rest")
    earlier = catalog.load(spark, "named_tables", "Rest")
    catalog.save(second, "named_tables", "Rest")
    assert {tuple(r) for r in catalog.listing(spark, "named_tables").collect()} == {("My_table_1", " My table (1) ", 2, 2), ("Rest", "Rest", 1, 1)}
    loaded = catalog.load(spark, "named_tables", " My table (1) ")
    assert loaded.dtypes == first.dtypes and loaded.collect() == first.collect() and earlier.count() == 2
    # A snapshot can be made from the one that it replaces.
    catalog.save(catalog.load(spark, "named_tables", "Rest").selectExpr("other", "1 as n"), "named_tables", "Rest")
    assert catalog.load(spark, "named_tables", "Rest").columns == ["other", "n"]
    with pytest.raises(ValueError):
        catalog.stored_name(" / ")
