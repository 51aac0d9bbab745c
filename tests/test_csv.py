"""CSV exports: quoting, float noise, timestamps, NULLs, header binding,
failures on malformed input, and a lossless customer round trip."""

import glob
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import LongType, StructField, StructType

from orderlens.sources import schemas
from orderlens.sources.csv import MissingColumnsError, read_csv_export, write_csv_export

from tests.builders import customer, table


def _file(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "orders.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


ORDERS = schemas.STAGED["orders"]


def test_reads_by_header_with_noise_and_nulls(spark):
    # Columns deliberately in another order than the declared schema.
    path = _file(
        "status,order_id,total_amount,order_date,customer_id,payment_method,discount_amount\n"
        '"A, ""B"" C",1,30.299999999999997,2025-07-01 10:00:00,7,NA,\n'
        "completed,2,10.5,2025-07-01 10:00:00.123456,,paypal,1.00\n")
    rows = sorted(read_csv_export(spark, path, ORDERS).collect())
    assert rows[0].status == 'A, "B" C'
    assert str(rows[0].total_amount) == "30.30"
    assert rows[0].payment_method == "NA"
    assert rows[0].discount_amount is None
    assert rows[1].customer_id is None
    assert rows[1].order_date.microsecond == 123456
    nulls = read_csv_export(spark, path, ORDERS, null_values=("NA",)).collect()
    assert sorted(r.payment_method for r in nulls if r.order_id == 1) == [None]


def test_header_only_is_empty(spark):
    path = _file("order_id,customer_id,order_date,total_amount,status,payment_method,"
                 "discount_amount\n")
    assert read_csv_export(spark, path, ORDERS).count() == 0


def test_missing_column_fails(spark):
    path = _file("order_id,customer_id,order_date,status,payment_method,discount_amount\n"
                 "1,2,2025-07-01 00:00:00,completed,paypal,0\n")
    with pytest.raises(MissingColumnsError):
        read_csv_export(spark, path, ORDERS)


def test_missing_file_fails(spark):
    with pytest.raises(AnalysisException):
        read_csv_export(spark, "/nonexistent/orders.csv", ORDERS)


@pytest.mark.parametrize("bad", ["2025-13-45 99:00:00,10.00", "2025-07-01 00:00:00,ten"])
def test_malformed_values_fail(spark, bad):
    path = _file("order_id,customer_id,order_date,total_amount,status,payment_method,"
                 f"discount_amount\n1,2,{bad},completed,paypal,0\n")
    with pytest.raises(Exception):
        read_csv_export(spark, path, ORDERS).collect()


def test_customer_round_trip(spark):
    # Made-up customers with awkward text: commas, quotes, a line break,
    # surrounding spaces, non-ASCII letters, an empty string and NA.
    rows = [customer(1, " Zoë ", 'O"Neil, Jr', "z@example.com", country="NA"),
            customer(2, "Line\nbreak", "", None, country=None, city="Łódź"),
            customer(2, "Line\nbreak", "", None, country=None, city="Łódź")]
    df = table(spark, "customers", rows)
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "customers")
    write_csv_export(df, path)
    back = read_csv_export(spark, path, schemas.CUSTOMERS)
    assert sorted(back.collect()) == sorted(df.collect())
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(f"{path}/part-*"))
    assert '1," Zoë ","O""Neil, Jr","z@example.com",2024-01-01,"NA","C",30,"Basic"\n' in text
    assert '2,"Line\nbreak","",,2024-01-01,,"Łódź",30,"Basic"\n' in text


def test_export_without_rows_has_a_header(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-"), "customers")
    write_csv_export(table(spark, "customers", []), path)
    assert read_csv_export(spark, path, schemas.CUSTOMERS).count() == 0


def test_files_with_differing_headers_do_not_load(spark, tmp_path):
    (tmp_path / "a.csv").write_text("order_id,customer_id,status\n1,2,paid\n")
    wanted = StructType([StructField("order_id", LongType()), StructField("customer_id", LongType())])
    assert read_csv_export(spark, str(tmp_path), wanted).collect() == [(1, 2)]
    (tmp_path / "b.csv").write_text("customer_id,order_id,status\n88,3,paid\n")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv_export(spark, str(tmp_path), wanted).collect()
    with pytest.raises(Exception, match="(?i)header"):
        read_csv_export(spark, str(tmp_path), wanted, line_breaks=False).collect()
