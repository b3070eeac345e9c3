"""Round trips through the export formats: gzip CSV, CSV in tar.gz, gzip JSON lines."""

import io
import json
import os
import tarfile

from armlytics import schemas
from armlytics.operators.common import utc
from armlytics.sources import csv_ingest, orders_json
from helpers import assert_same_rows, frame


def test_consumers_csv_round_trip(spark, scratch):
    # Made-up profiles for the test: leading zeros, padding, quotes, emoji, decomposed accents, NULLs.
    rows = [
        {"customer_id": "00ab", "language": " pt-br ", "created_at": utc(2018, 1, 2, 3, 4, 5, 123456),
         "active": True, "customer_name": 'Jo"ao, \U0001F600', "customer_phone_area": "011",
         "customer_phone_number": "0 1234-5678"},
        {"customer_id": "00ab", "language": None, "created_at": utc(2019, 1, 1), "active": None,
         "customer_name": "José", "customer_phone_area": None, "customer_phone_number": ""},
    ]
    df = frame(spark, schemas.CONSUMERS, rows)
    csv_ingest.write_csv_export(df, f"{scratch}/csv")
    back = csv_ingest.ingest_consumers_csv(spark, f"{scratch}/csv", f"{scratch}/table", f"{scratch}/q")
    assert_same_rows(back.collect(), df.collect())


def test_malformed_csv_lines_are_quarantined(spark, scratch):
    os.makedirs(f"{scratch}/csv")
    with open(f"{scratch}/csv/part.csv", "w") as fh:
        fh.write("id,created_at,enabled,price_range,average_ticket,delivery_time,minimum_order_value,"
                 "merchant_zip_code,merchant_city,merchant_state,merchant_country\n")
        fh.write("m1,2018-01-01T00:00:00.000000Z,true,2,10.5,30,0.0,01234,Sao Paulo,SP,BR\n")
        fh.write("m2,2018-01-01T00:00:00.000000Z,maybe,two,10.5,30,0.0,01234,Rio,RJ,BR\n")
    back = csv_ingest.ingest_merchants_csv(spark, f"{scratch}/csv", f"{scratch}/table", f"{scratch}/q")
    rows = back.collect()
    assert [(r.id, r.price_range, r.merchant_zip_code) for r in rows] == [("m1", 2, "01234")]
    assert spark.read.parquet(f"{scratch}/q").count() == 1


def test_assignments_from_tar_gz(spark, scratch):
    text = 'customer_id,is_target\n00a,target\n00b, Control\n00c,\n00a,target\n'
    os.makedirs(f"{scratch}/archive")
    with tarfile.open(f"{scratch}/archive/ab.tar.gz", "w:gz") as tar:
        data = text.encode()
        info = tarfile.TarInfo("export/ab_test_ref.csv")
        info.size = len(data)
        tar.addfile(info, io.BytesIO(data))
    back = csv_ingest.ingest_assignments_archive(spark, f"{scratch}/archive", f"{scratch}/table")
    assert back.columns == ["customer_id", "is_target"]
    assert sorted(back.collect(), key=lambda r: (r[0], r[1] or "")) == sorted(
        [("00a", "target"), ("00b", " Control"), ("00c", None), ("00a", "target")], key=lambda r: (r[0], r[1] or ""))


def test_orders_json_both_item_encodings(spark, scratch):
    os.makedirs(f"{scratch}/json")
    items = [{"name": "Pastel", "quantity": 1, "unit_price": 9.5}]
    with open(f"{scratch}/json/part.json", "w") as fh:
        fh.write(json.dumps({"order_id": "o1", "customer_id": "007", "items": items,
                             "order_created_at": "2019-01-01T10:00:00.000000Z"}) + "\n")
        fh.write(json.dumps({"order_id": "o2", "customer_id": "008", "items": json.dumps(items)}) + "\n")
    back = orders_json.ingest_orders_json(spark, f"{scratch}/json", f"{scratch}/table")
    got = {r.order_id: r for r in back.collect()}
    assert got["o1"].customer_id == "007"
    assert got["o1"].parsed_items[0].unit_price == 9.5 and got["o2"].parsed_items[0].unit_price == 9.5
    assert got["o1"].order_created_at is not None


def test_archived_csv_keeps_quoted_newlines(spark, scratch):
    # Made-up labels with a quoted newline and doubled quotes, to exercise the record splitter.
    text = 'customer_id,is_target\r\n00a,"tar\nget"\r\n00b,"say ""control"""\r\n00c,control\r\n'
    os.makedirs(f"{scratch}/archive")
    with tarfile.open(f"{scratch}/archive/ab.tar.gz", "w:gz") as tar:
        data = text.encode()
        info = tarfile.TarInfo("ab_test_ref.csv")
        info.size = len(data)
        tar.addfile(info, io.BytesIO(data))
    back = csv_ingest.ingest_assignments_archive(spark, f"{scratch}/archive", f"{scratch}/table")
    assert sorted(tuple(r) for r in back.collect()) == [
        ("00a", "tar\nget"), ("00b", 'say "control"'), ("00c", "control")]


def test_archived_files_keep_their_own_headers_and_quoted_empties(spark, scratch):
    files = {"a.csv": 'customer_id,is_target\n1,target\n2,""\n3,\n', "b.csv": "is_target,customer_id\ncontrol,4\n"}
    os.makedirs(f"{scratch}/archive")
    with tarfile.open(f"{scratch}/archive/ab.tar.gz", "w:gz") as tar:
        for name, text in files.items():
            info = tarfile.TarInfo(name)
            info.size = len(text)
            tar.addfile(info, io.BytesIO(text.encode()))
    back = csv_ingest.ingest_assignments_archive(spark, f"{scratch}/archive", f"{scratch}/table")
    assert {r.customer_id: r.is_target for r in back.collect()} == {"1": "target", "2": "", "3": None, "4": "control"}
