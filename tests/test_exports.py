import json

from feedforge.plans import feeds as fd
from feedforge.plans import jobs, monitoring
from feedforge.sinks.exports import write_chunk_files, write_documents


def test_chunk_files_and_documents_read_back(spark, data_root, tmp_path):
    data = f"{data_root}/sf0.01"
    relay = fd.Relay(spark, data)
    chunks = str(tmp_path / "chunks")
    write_chunk_files(fd.blocks(relay, fd.PAGED_FEEDS), chunks)
    write_chunk_files(fd.blocks(relay, fd.PAGED_FEEDS), chunks)  # a rerun replaces the same files
    lines = spark.read.text(chunks)
    expected = jobs.chunk_file_export(spark, data).collect()
    assert lines.count() == sum(r.n_records for r in expected)
    per_page = {(r.extract_id, r.page): r["count"] for r in lines.groupBy("extract_id", "page").count().collect()}
    assert per_page == {(r.extract_id, r.page): r.n_records for r in expected}

    docs = monitoring.extract_json_export(spark, data)
    out = str(tmp_path / "docs")
    write_documents(docs.where("document IS NOT NULL"), out)
    back = spark.read.text(out).collect()
    assert len(back) == docs.where("document IS NOT NULL").count()
    for r in back:
        json.loads(r.value)
