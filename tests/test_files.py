"""File readers: exact round trips of the stored tables through CSV and
JSON files."""

import os

from pyspark.sql import functions as F

from daybook.sources import read_table
from daybook.sources.files import read_grids_json, read_log_csv, read_pages_json
from daybook.sources.tables import LOG_CELLS


def _blank_as_null(df):
    return df.select(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in LOG_CELLS else c
                       for c in df.columns])


def test_csv_round_trip(spark, sf_small, scratch):
    rows = read_table(spark, sf_small, "log_rows").dropDuplicates(["export_id", "line_no"])
    # One CSV file per export (a folder per export id), lines in order.
    out = os.path.join(scratch, "csv")
    (rows.repartition("export_id").sortWithinPartitions("export_id", "line_no")
     .select("export_id", *LOG_CELLS)
     .write.partitionBy("export_id")
     .options(escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
     .csv(out))
    got = read_log_csv(spark, out)
    # The reader drops a byte-order mark that starts a file (line 1).
    first = F.col("line_no") == 1
    want = _blank_as_null(rows.withColumn(
        "Title", F.when(first, F.regexp_replace("Title", "^\ufeff", "")).otherwise(F.col("Title"))))
    assert got.exceptAll(want).count() == 0
    assert want.exceptAll(got).count() == 0


def test_csv_lines_of_equal_file_names_stay_apart(spark, scratch):
    # Made-up export files: every kind of line end, quotes and a file cut off.
    texts = {
        1: 'Title,date\r\nPat’s Phone,"March 3, 2026", 7 ,1,2.5,"a ""b"",\r\nc",x,y\r\n',
        2: '\ufeffTitle\n\n,,,,,\n5" wide,"",\ufeff',
        3: 'A,B,"cut, off',
        4: '',
    }
    for export_id, text in texts.items():
        folder = os.path.join(scratch, "landing", f"export_id={export_id}")
        os.makedirs(folder)
        with open(os.path.join(folder, "my log.csv"), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    got = read_log_csv(spark, os.path.join(scratch, "landing")).orderBy("export_id", "line_no")
    empty = (None,) * 6
    assert [tuple(r) for r in got.collect()] == [
        (1, 1, "Title", "date", *empty[2:]),
        (1, 2, "Pat’s Phone", "March 3, 2026", " 7 ", "1", "2.5", 'a "b",\r\nc'),
        (2, 1, "Title", *empty[1:]),
        (2, 2, *empty),
        (2, 3, *empty),
        (2, 4, '5" wide', None, "\ufeff", *empty[3:]),
        (3, 1, "A", "B", "cut, off", *empty[3:]),
    ]


def test_many_folders_are_listed_in_few_tasks(spark, scratch):
    for export_id in range(200):
        os.makedirs(os.path.join(scratch, f"export_id={export_id}"))
        with open(os.path.join(scratch, f"export_id={export_id}", "log.csv"), "w") as f:
            f.write(f"Title {export_id}")
    sc = spark.sparkContext
    sc.setJobGroup("listing", "lists the folders")
    try:
        got = read_log_csv(spark, scratch)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    status = sc.statusTracker()
    stages = [s for j in status.getJobIdsForGroup("listing") for s in status.getJobInfo(j).stageIds]
    assert stages and sum(status.getStageInfo(s).numTasks for s in stages) <= 4 * sc.defaultParallelism
    assert {(r.export_id, r.Title) for r in got.collect()} == {(i, f"Title {i}") for i in range(200)}


def test_json_round_trips(spark, sf_small, scratch):
    grids = read_table(spark, sf_small, "sheet_grids")
    pages = read_table(spark, sf_small, "page_responses")
    grids.write.json(os.path.join(scratch, "grids"))
    pages.write.json(os.path.join(scratch, "pages"))
    g = read_grids_json(spark, os.path.join(scratch, "grids"))
    p = read_pages_json(spark, os.path.join(scratch, "pages"))
    assert g.exceptAll(grids).count() == 0 and grids.exceptAll(g).count() == 0
    assert p.exceptAll(pages).count() == 0 and pages.exceptAll(p).count() == 0
