import datetime as dt

from monthcast.operators.quality import duplicate_sale_rows, input_quality_report
from monthcast.sources.tables import SALES_SCHEMA


def _feed(spark):
    at = dt.datetime(2017, 1, 6, tzinfo=dt.timezone.utc)
    row = ("20170105", "P1", "a", None, "S1", "Italia", "IT1", "1", "2.0")
    # The second row has the same texts as the first, but in other columns.
    moved = ("20170105", "P1", None, "a", "S1", "Italia", "IT1", "1", "2.0")
    other = ("20170105", "P2", "b", "c", "S1", "Italia", "IT1", "1", "2.0")
    later = at + dt.timedelta(days=1)
    return spark.createDataFrame([(*row, at), (*moved, at), (*other, at), (*other, at), (*other, later)], SALES_SCHEMA)


def test_rows_without_a_copy_are_not_grouped_by_their_texts(spark):
    sales = _feed(spark)
    found = duplicate_sale_rows(sales)
    assert [(r.productCode, r.copies, r.deliveries) for r in found.collect()] == [("P2", 3, 2)]
    products, approvals = spark.createDataFrame([("P1", "x")], "id string, name string"), spark.createDataFrame([], "productCode string, vehicle string")
    report = {(r.tableName, r.issue): r.rowCount for r in input_quality_report(products, approvals, sales).collect()}
    assert report["cross_sales", "repeated_row"] == 1
    assert "LeftSemi" in found._jdf.queryExecution().optimizedPlan().toString()
