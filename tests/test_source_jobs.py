"""Fetched pages and name archives against a plain reading of the same tables."""

import io
import json
import os
import zipfile
from collections import Counter

import pytest

from tidemark.plans import source_jobs
from tidemark.sources.archives import read_name_archives
from tidemark.sources.paged_api import fetched_records
from tidemark.sources.tables import read_table


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_fetched_pages(spark, data_root, name):
    folder = os.path.join(data_root, name)
    runs = {}
    for r in read_table(spark, folder, "api_pages").collect():
        runs.setdefault(r["run_id"], {})[r["skip"]] = json.loads(r["body"])["records"]
    wanted = Counter()
    for run, pages in runs.items():
        end = min((skip for skip, records in pages.items() if not records), default=1 << 62)
        wanted.update((run, skip, r["id"], r.get("floodEvent"), r.get("amountPaidOnBuildingClaim"))
                      for skip, records in pages.items() if skip < end for r in records)
    rows = source_jobs.api_page_ingest(spark, folder).select("run_id", "skip", "id", "floodEvent", "amountPaidOnBuildingClaim").collect()
    assert Counter(map(tuple, rows)) == wanted and wanted


def test_unreadable_pages_fail_unless_they_follow_the_end(spark):
    # Made-up responses.
    page = lambda n: json.dumps({"records": [{"id": str(n)}]})
    schema = "run_id long, skip long, body string"
    pages = [(1, 0, page(0)), (1, 1, json.dumps({"records": []})), (1, 2, "error"), (2, 0, page(5))]
    read = lambda rows: sorted(r["id"] for r in fetched_records(spark.createDataFrame(rows, schema), source_jobs.CLAIM_RECORD).collect())
    assert read(pages) == ["0", "5"]
    with pytest.raises(Exception, match="no readable records in run 3 at 0"):
        read([*pages, (3, 0, "error"), (3, 1, page(1))])


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_name_archives(spark, data_root, name):
    folder = os.path.join(data_root, name)
    wanted = Counter()
    for r in read_table(spark, folder, "name_archives").collect():
        with zipfile.ZipFile(io.BytesIO(bytes(r["content"]))) as archive:
            for member in archive.namelist():
                if member.upper().endswith(".TXT"):
                    for line in archive.read(member).decode().splitlines():
                        state, sex, year, first, count = line.split(",")
                        wanted[state, sex, int(year), first, int(count), r["file_name"]] += 1
    rows = source_jobs.name_archive_scan(spark, folder).collect()
    assert Counter(map(tuple, rows)) == wanted and wanted


def test_archives_in_a_folder(spark, tmp_path):
    # Made-up counts.
    with zipfile.ZipFile(tmp_path / "names.zip", "w") as archive:
        archive.writestr("MA.TXT", "MA,F,1990,Ann,12\r\nMA,M,1990,Bob,many")
        archive.writestr("about.pdf", "no names")
    assert sorted(map(tuple, read_name_archives(spark, str(tmp_path)).collect())) == [
        ("MA", "F", 1990, "Ann", 12), ("MA", "M", 1990, "Bob", None)]
