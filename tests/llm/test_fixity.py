import pytest
from pyspark.sql import functions as F

from banklens.llm.fixity import FILE_RECORDS, damaged_records, manifest, merkle_tree


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(i, f"http://example.com/{i % 7}", f"<p>{'é' * (i % 50)}</p>", 1) for i in range(2345)]
    rows += [(None, None, None, 1), (9000, "u", "", 1), (9000, "u", "", 1)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, file int")


def test_offsets_follow_record_lengths(pages):
    rows = manifest(pages).orderBy("file", "at").collect()
    assert len(rows) == pages.count()
    for a, b in zip(rows, rows[1:]):
        assert (b.file, b.at, b.offset) == ((a.file, a.at + 1, a.offset + a.length) if b.at else (a.file + 1, 0, 0))
    assert rows[-1].file == len(rows) // FILE_RECORDS


def test_finds_exactly_the_damage(pages):
    # one byte changed in two records, deliberately
    broken = pages.selectExpr("page_id", "url", "case when page_id in (17, 1999) then concat('#', substr(html, 2)) else html end html")
    ours = manifest(pages)
    found = damaged_records(ours, manifest(broken)).collect()
    assert sorted((r.page_id, r.status) for r in found) == [(17, "damaged"), (1999, "damaged")]
    placed = {r.page_id: (r.file, r.at, r.offset, r.length) for r in ours.where("page_id in (17, 1999)").collect()}
    assert {r.page_id: (r.file, r.record, r.offset, r.length) for r in found} == placed
    assert damaged_records(ours, manifest(pages)).collect() == []


def test_lost_added_and_shortened_records_leave_the_others_alone(pages):
    # deliberate damage: one record lost, one shortened, one of two copies lost, one added
    broken = pages.where("page_id is null or page_id not in (5, 9000)").selectExpr(
        "page_id", "url", "case when page_id = 1017 then substr(html, 2) else html end html")
    more = pages.where("page_id = 9000").limit(1).union(pages.where("page_id = 1500").withColumn("url", F.lit("v"))).select("page_id", "url", "html")
    ours = manifest(pages)
    found = damaged_records(ours, manifest(broken.union(more), ours)).collect()
    assert sorted((r.page_id, r.status) for r in found) == [(5, "missing"), (1017, "damaged"), (1500, "added"), (9000, "missing")]


def test_lost_tail_and_empty(pages):
    found = damaged_records(manifest(pages), manifest(pages.where("page_id < 2340 or page_id is null"))).collect()
    assert {r.status for r in found} == {"missing"} and len(found) == 7
    none = manifest(pages.limit(0))
    assert damaged_records(none, none).collect() == []
    assert merkle_tree(none)[-1].collect() == []
