"""CSV import of a raw export and the clean-leads CSV round trip."""

from __future__ import annotations

import csv
import os
import tempfile

import pytest

from leadflow.schemas import LEADS_CLEAN, RAW_SCHEMAS
from leadflow.sources.csv_export import read_clean_csv, write_clean_csv
from leadflow.sources.csv_import import csv_records, read_export_csv


def test_raw_export_csv_nulls_missing_tokens(spark):
    # A tiny lead export typed by hand for the test; the names are made up.
    text = (
        "index,lead_id,created_date,lead_source,product_line,region,nam_owner,client_type,"
        "deal_value_usd,period,lead_status,disqualified_reason,exported_at\n"
        '1,L-P1-0000000001,03/05/2024, trade show ,Smart Lighting,N/A,Owner 0002,Campus,1200.0,P1,Open,,'
        "2024-03-06 10:00:00\n"
        '2,L-P1-0000000002,TBD,Upsell,"Smart Mobility (EV/Parking)",#N/A,NULL,Campus,,P1,Disqualified,'
        '"said ""no"", twice",2024-03-07 11:00:00\n'
    )
    folder = tempfile.mkdtemp(prefix="leadflow-csv-")
    with open(os.path.join(folder, "export.csv"), "w") as fh:
        fh.write(text)
    rows = {r["index"]: r for r in read_export_csv(spark, folder).collect()}
    assert rows[1]["region"] is None and rows[1]["lead_source"] == " trade show "
    assert rows[2]["nam_owner"] is None and rows[2]["region"] is None
    assert rows[2]["product_line"] == "Smart Mobility (EV/Parking)"
    assert rows[2]["disqualified_reason"] == 'said "no", twice'
    assert rows[2]["deal_value_usd"] is None


def test_clean_csv_round_trip(spark):
    rows = [(1, "L-1", None, "Web", "Digital Signage", "West", "Unassigned", None, None, "P1", "Open",
             None, False),
            (2, "L-2", None, "Web", "Digital Signage", "", "Owner 0003", "Campus", 5.0, "P2",
             "Disqualified", "line one\nline, two", True)]
    df = spark.createDataFrame(rows, LEADS_CLEAN)
    out = os.path.join(tempfile.mkdtemp(prefix="leadflow-csv-"), "export")
    write_clean_csv(df, out)
    back = read_clean_csv(spark, out, LEADS_CLEAN)
    assert sorted(back.collect()) == sorted(df.collect())


def test_import_numbers_records_across_files_and_matches_names(spark):
    # Three small export files made up for the test, with columns in an order of their own.
    names = ["lead_status", "lead_id", "exported_at", "created_date", "lead_source", "product_line", "region", "nam_owner",
             "client_type", "deal_value_usd", "period", "disqualified_reason", "remark"]
    folder = tempfile.mkdtemp(prefix="leadflow-csv-")
    for part, ids in enumerate([["a", "b", "c"], [], ["d", " e\t"]]):
        with open(os.path.join(folder, f"part-{part}.csv"), "w") as file:
            file.write(",".join(names) + "\n")
            for i in ids:
                file.write(f'Open,"{i}",2024-03-06 10:00:00,"two\nlines",,,,,,nan,P1,"a ""b"", c",x\n')
    rows = read_export_csv(spark, folder).orderBy("index").collect()
    assert [(r["index"], r.lead_id) for r in rows] == [(0, "a"), (1, "b"), (2, "c"), (3, "d"), (4, " e\t")]
    assert {(r.created_date, r.deal_value_usd, r.disqualified_reason) for r in rows} == {("two\nlines", None, 'a "b", c')}


def test_import_fails_without_a_column(spark):
    folder = tempfile.mkdtemp(prefix="leadflow-csv-")
    with open(os.path.join(folder, "export.csv"), "w") as file:
        file.write("lead_id,region\nx,West\n")
    with pytest.raises(ValueError, match="created_date"):
        read_export_csv(spark, folder)


def test_one_file_is_read_by_several_tasks(spark):
    # A made-up export of one file whose fields hold line breaks, quotes and what looks like a header.
    names = [f.name for f in RAW_SCHEMAS["raw_leads"] if f.name != "index"]
    folder = tempfile.mkdtemp(prefix="leadflow-csv-")
    notes = ["plain", 'a "quoted" word', "two\nlines", "\n\n", ",".join(names), '"\n"', "x" * 900 + "\n" + "y" * 900]
    with open(os.path.join(folder, "export-9.csv"), "w", newline="") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerow(names)
        for i in range(3000):
            writer.writerow([f"L{i}" if n == "lead_id" else notes[i % 7] if n == "disqualified_reason" else "" for n in names])
    with open(os.path.join(folder, "export-10.csv"), "w") as file:
        file.write(",".join(names) + "\nlast" + "," * (len(names) - 1) + "\n")
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert csv_records(spark, folder).sparkSession.read.text(folder).rdd.getNumPartitions() > 20
        rows = read_export_csv(spark, folder).orderBy("index").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert [r["index"] for r in rows] == list(range(3001))
    assert [(r.lead_id, r.disqualified_reason) for r in rows] == [(f"L{i}", notes[i % 7]) for i in range(3000)] + [("last", None)]


def test_import_fails_for_files_with_different_headers(spark):
    names = [f.name for f in RAW_SCHEMAS["raw_leads"]]
    folder = tempfile.mkdtemp(prefix="leadflow-csv-")
    for part, columns in enumerate([names, names[::-1]]):
        with open(os.path.join(folder, f"part-{part}.csv"), "w") as file:
            file.write(",".join(columns) + "\n" + "," * (len(names) - 1) + "\n")
    with pytest.raises(Exception, match="another header"):
        read_export_csv(spark, folder).collect()


def test_records_on_one_line_stay_where_they_are_read(spark):
    # A made-up export; one record of it goes over two lines.
    folder = tempfile.mkdtemp(prefix="leadflow-csv-")
    with open(os.path.join(folder, "export.csv"), "w") as file:
        file.write("id,remark\n" + "".join(f'{i},"two\nlines"\n' if i == 700 else f"{i},one line\n" for i in range(2000)))
    usual = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = csv_records(spark, folder)
        whole = [r["index"] for r in found.where("text NOT LIKE '%two%'").collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", usual)
    assert sorted(whole) == [-1, *range(700), *range(701, 2000)]  # the header comes before the first record
    assert sum(b != a + 1 for a, b in zip(whole, whole[1:])) < 20
    assert [(r["index"], r.text) for r in found.where("text LIKE '%two%'").collect()] == [(700, '700,"two\nlines"')]
