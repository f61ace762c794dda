"""CSV files cut into many small parts, compared with Python's own CSV reader."""

from __future__ import annotations

import csv
import io
import os
import random

import pytest

from chorus.plans import ingest
from chorus.sources import csv as csvsrc
from chorus.sources import records
from chorus.sources.store import FeedbackStore
from chorus.streaming import ingest as stream_ingest

PIECES = ["plain", "", ' with ""quotes""', "a\nb", "\n\n", ",", "x" * 90, "é☃", '""', "\n,\n", "tail "]


def made_up_file(path: str, rows: int, end: str, quote_all: bool, seed: int) -> list[list[str]]:
    """Made-up records whose cells have quotes, commas and line breaks."""
    rng = random.Random(seed)
    cells = [[str(i), "".join(rng.choices(PIECES, k=rng.randint(0, 4))), rng.choice(PIECES)] for i in range(rows)]
    out = io.StringIO()
    writer = csv.writer(out, lineterminator=end, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL)
    writer.writerows([["Id", "Text", "More"], *cells])
    with open(path, "w", newline="", encoding="utf-8") as f:
        f.write(out.getvalue())
    return cells


@pytest.fixture()
def small_parts(monkeypatch):
    monkeypatch.setattr(records, "PART_SETTINGS", records.PART_SETTINGS | {
        "spark.sql.files.maxPartitionBytes": "100", "spark.sql.files.openCostInBytes": "1"})


@pytest.mark.parametrize("end", ["\n", "\r\n", "\r"])
@pytest.mark.parametrize("quote_all", [True, False])
def test_parts_give_every_record_once(spark, scratch_dir, small_parts, end, quote_all):
    paths = [os.path.join(scratch_dir, f"amazon_{k}.csv") for k in range(2)]
    want = [row for k, path in enumerate(paths) for row in made_up_file(path, 60 + k, end, quote_all, k)]
    got = csvsrc.csv_scan(spark, paths)
    assert records.read_records(spark, paths, end).rdd.getNumPartitions() > 20
    rows = got.orderBy("_file", "_row").collect()
    assert [[r.Id, r.Text, r.More] for r in rows] == [[c or None for c in row] for row in want]
    assert [r._row for r in rows] == [*range(60), *range(61)]


def test_quotes_inside_unquoted_cells_open_nothing(spark, scratch_dir, small_parts):
    path = os.path.join(scratch_dir, "amazon_inches.csv")
    with open(path, "w") as f:
        f.write("Id,Text\n" + "".join(f'{i},5" pipe\n' for i in range(41)))
    assert [r.Text for r in csvsrc.csv_scan(spark, [path]).collect()] == ['5" pipe'] * 41


def test_a_record_may_be_longer_than_parts(spark, scratch_dir, small_parts, monkeypatch):
    monkeypatch.setattr(records, "SHORT_BYTES", 50)
    path = os.path.join(scratch_dir, "amazon_long.csv")
    text = "\n".join(f"line {i}" for i in range(200))
    with open(path, "w") as f:
        f.write(f'Id,Text\n1,"{text}"\n2,"next"\n')
    assert [(r._row, r.Text) for r in csvsrc.csv_scan(spark, [path]).orderBy("_row").collect()] == [(0, text), (1, "next")]


def test_rule_checks_parse_each_record_once(spark, scratch_dir):
    path = os.path.join(scratch_dir, "amazon_rules.csv")
    made_up_file(path, 5, "\n", True, 1)
    invalid = ingest.invalid_rows(ingest.multi_file_ingest(spark, path).rows)
    plan = invalid._jdf.queryExecution().optimizedPlan().toString().lower()
    assert plan.count("from_csv") + plan.count("csvtostructs") == 1


def test_folder_of_files_in_parts(spark, scratch_dir, small_parts):
    want = {name: made_up_file(os.path.join(scratch_dir, name), 40, end, True, 3)
            for name, end in (("amazon_a.csv", "\n"), ("amazon_b.csv", "\r\n"))}
    batch = ingest.multi_file_ingest(spark, scratch_dir)
    got = {(r.file_name, r.source_id): r.raw_text for r in batch.rows.collect()}
    assert got == {(name, row[0]): row[1] or None for name, rows in want.items() for row in rows}


def test_cap_counts_records_through_all_parts(spark, scratch_dir, small_parts):
    paths = [os.path.join(scratch_dir, f"amazon_{k}.csv") for k in range(2)]
    for k, path in enumerate(paths):
        made_up_file(path, 20 + 20 * k, "\n", True, k)
    kept = csvsrc.cap_rows(csvsrc.csv_scan(spark, paths), 30).orderBy("_file", "_row").collect()
    assert [(r._row, r.Id) for r in kept] == [(i, str(i)) for n in (20, 30) for i in range(n)]


def test_stream_stores_files_in_parts(spark, scratch_dir, small_parts):
    landing, store = os.path.join(scratch_dir, "landing"), FeedbackStore.create(spark, os.path.join(scratch_dir, "store"))
    os.makedirs(landing)
    want = made_up_file(os.path.join(landing, "amazon_1.csv"), 30, "\n", True, 5)
    stream_ingest.stream_ingest_exports(spark, landing, store, os.path.join(scratch_dir, "checkpoint")).awaitTermination()
    got = {r.source_id: r.raw_text for r in store.raw().collect()}
    assert got == {row[0]: row[1] for row in want if row[1].strip()}
