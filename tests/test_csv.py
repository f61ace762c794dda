"""CSV exports written here by plain Python and read by the library."""

from __future__ import annotations

import csv
import os

import pytest

from chorus.plans import ingest
from chorus.sources import csv as csvsrc

# Made-up export rows: quotes, line breaks, padding, NA tokens, a blank text.
AMAZON = [
    {"Id": "1", "ProductId": "P1", "UserId": "u", "ProfileName": "Ann", "Score": " 5 ",
     "Time": "1718668800", "Summary": "s", "Text": 'He said "great"\nthen left.'},
    {"Id": "2", "ProductId": "P1", "UserId": "u", "ProfileName": "N/A", "Score": "five",
     "Time": "", "Summary": "s", "Text": "   "},
    {"Id": "3", "ProductId": "P2", "UserId": "u", "ProfileName": "Bo", "Score": "4.25",
     "Time": "1.7e9", "Summary": "s", "Text": "  padded, with comma  "},
]


def write(path, rows, header, bom=False):
    with open(path, "w", newline="", encoding="utf-8-sig" if bom else "utf-8") as f:
        w = csv.DictWriter(f, fieldnames=header, quoting=csv.QUOTE_ALL)
        w.writeheader()
        w.writerows(rows)


@pytest.fixture()
def folder(scratch_dir):
    header = list(AMAZON[0])
    write(os.path.join(scratch_dir, "amazon_a.csv"), AMAZON, header)
    write(os.path.join(scratch_dir, "amazon_b.csv"), AMAZON[:2], list(reversed(header)), bom=True)
    write(os.path.join(scratch_dir, "manual.csv"),
          [{"source_id": "M1", "raw_text": "ok", "rating": "4.25", "feedback_date": "3/5/2024"}],
          ["source_id", "raw_text", "rating", "feedback_date"])
    with open(os.path.join(scratch_dir, "notes.txt"), "w") as f:
        f.write("not an export")
    return scratch_dir


def test_scan_binds_by_header_and_keeps_text(spark, folder):
    files = [os.path.join(folder, "amazon_a.csv"), os.path.join(folder, "amazon_b.csv")]
    rows = csvsrc.csv_scan(spark, files).orderBy("_file", "_row").collect()
    assert [r.Text for r in rows] == ['He said "great"\nthen left.', "   ",
                                      "  padded, with comma  ", 'He said "great"\nthen left.', "   "]
    assert [r.ProfileName for r in rows][:2] == ["Ann", None]
    assert [r._row for r in rows] == [0, 1, 2, 0, 1]
    assert rows[3].Score == " 5 " and rows[4].Time is None


def test_folder_load_routes_caps_and_maps(spark, folder):
    batch = ingest.multi_file_ingest(spark, folder, max_rows=2)
    rows = batch.rows.orderBy("file_name", "_row").collect()
    assert [(r.file_name, r.source) for r in rows] == [
        ("amazon_a.csv", "amazon_review"), ("amazon_a.csv", "amazon_review"),
        ("amazon_b.csv", "amazon_review"), ("amazon_b.csv", "amazon_review"),
        ("manual.csv", "manual")]
    first = rows[0]
    assert str(first.rating) == "5.0" and str(first.feedback_date) == "2024-06-18"
    assert str(rows[4].rating) == "4.3" and str(rows[4].feedback_date) == "2024-03-05"
    kept = ingest.prepare_rows(batch.rows).filter("size(violations) = 0").count()
    assert kept == 3   # the two blank texts are dropped


def test_override_and_missing_and_empty(spark, folder, scratch_dir):
    assert ingest.multi_file_ingest(spark, folder, dataset="nope").rows is None
    found = ingest.multi_file_ingest(spark, [os.path.join(folder, "manual.csv"),
                                             os.path.join(folder, "gone.csv")])
    assert found.missing == [os.path.join(folder, "gone.csv")] and found.rows.count() == 1
    empty = os.path.join(scratch_dir, "empty")
    os.makedirs(empty)
    with pytest.raises(FileNotFoundError):
        ingest.multi_file_ingest(spark, empty)


def test_unparseable_file_fails_the_read(spark, scratch_dir):
    # A made-up broken file: a record with more fields than the header.
    path = os.path.join(scratch_dir, "amazon_bad.csv")
    with open(path, "w") as f:
        f.write('Id,Text\n1,"fine"\n2,"one",extra,fields\n')
    with pytest.raises(Exception):
        csvsrc.csv_scan(spark, [path]).collect()


# Made-up broken files: one open quote, an open quote in the last field, two open ones.
@pytest.mark.parametrize("records", ['1,"fine"\n2,"open\n3,next\n', '1,fine\n"2,open\n3,next\n', '1,"open\n2,"open\n3,x\n',
                                     '1,"open\n2,"x"\n', '1,"closed" and more\n'])
def test_unclosed_quotes_fail_the_read(spark, scratch_dir, records):
    path = os.path.join(scratch_dir, "amazon_open.csv")
    with open(path, "w") as f:
        f.write("Id,Text\n" + records)
    with pytest.raises(Exception):
        csvsrc.csv_scan(spark, [path]).collect()
