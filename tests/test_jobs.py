"""Entry-point jobs and file readers: text layouts in and out, quarantines, upserts, resumption."""

import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.__main__ import main as cli
from quarry.plans import matrices, text, vectors, wiki
from quarry.sources import files
from quarry.sources.tables import table_path


def read_out(path):
    lines = []
    for f in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(f, encoding="utf-8") as fh:
            lines += fh.read().split("\n")[:-1]
    return lines


def write_text(path, name, content):
    os.makedirs(path, exist_ok=True)
    with open(os.path.join(path, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(content)
    return path


def test_word_count_job_writes_tab_lines(spark, sf001, tmp_path):
    out = str(tmp_path / "wc")
    text.run_word_count(spark, table_path(sf001, "text_files"), out)
    got = dict(line.rsplit("\t", 1) for line in read_out(out))
    want = {r["word"]: str(r["n"]) for r in text.word_count(spark, sf001).collect()}
    assert got == want
    text.run_word_count(spark, table_path(sf001, "text_files"), out)
    assert len(read_out(out)) == len(want)


def test_cli_runs_a_job(spark, sf001, tmp_path):
    out = str(tmp_path / "cli")
    cli(["citation-counts", table_path(sf001, "citations"), out])
    assert all("\t" in line for line in read_out(out))


def test_inverted_index_job_with_stop_word_file(spark, tmp_path):
    src = str(tmp_path / "docs.parquet")
    spark.createDataFrame([(1, "p/a.txt", "Ox ox the", None, None), (2, "p/b.txt", "ox! zebra", None, None)],
                          "file_id long, path string, body string, modified_at timestamp, ingested_at timestamp"
                          ).write.parquet(src)
    stop = write_text(str(tmp_path / "stop"), "stop.txt", "zebra\n")
    out = str(tmp_path / "idx")
    text.run_inverted_index(spark, src, out, stop)
    assert sorted(read_out(out)) == ["ox\t<1,2>;<2,1>;<total,3>.", "the\t<1,1>;<total,1>."]


def test_matrix_job_reads_and_writes_cells(spark, tmp_path):
    m = write_text(str(tmp_path / "m"), "M.txt", "1,1\t1\n1,2\t2\n2,1\t3\n2,2\t4\n")
    n = write_text(str(tmp_path / "n"), "N.txt", "1,1\t5\n1,2\t6\n2,1\t7\n2,2\t8\n")
    out = str(tmp_path / "p")
    matrices.run_matrix_multiply(spark, m, n, out)
    assert sorted(read_out(out)) == ["1,1\t19", "1,2\t22", "2,1\t43", "2,2\t50"]


def test_kmeans_job_resumes(spark, sf001, tmp_path):
    src = table_path(sf001, "vectors")
    state = str(tmp_path / "state")
    vectors.run_kmeans(spark, 4, 2, src, str(tmp_path / "o1"), state)
    res = vectors.run_kmeans(spark, 4, 5, src, str(tmp_path / "o2"), state)
    vectors.run_kmeans(spark, 4, 5, src, str(tmp_path / "o3"), str(tmp_path / "fresh"))
    assert res["invalid"] >= 0
    assert sorted(read_out(str(tmp_path / "o2"))) == sorted(read_out(str(tmp_path / "o3")))


def test_upserts_are_idempotent_and_order_free(spark, sf001, tmp_path):
    src = table_path(sf001, "text_files")
    rows = spark.read.parquet(src)
    early = str(tmp_path / "early.parquet")
    late = str(tmp_path / "late.parquet")
    rows.filter(F.col("file_id") % 2 == 0).write.parquet(early)
    rows.filter(F.col("file_id") % 2 == 1).write.parquet(late)
    t1 = str(tmp_path / "t1")
    text.run_latest_file_versions(spark, late, t1)
    text.run_latest_file_versions(spark, early, t1)
    again = text.run_latest_file_versions(spark, early, t1)
    want = text.latest_file_versions(spark, sf001)
    key = ["path", "file_id", "modified_at"]
    assert sorted(map(tuple, again.select(key).collect())) == sorted(map(tuple, want.select(key).collect()))
    res = wiki.run_wiki_page_upsert(spark, table_path(sf001, "wiki_dump"), str(tmp_path / "w"))
    res2 = wiki.run_wiki_page_upsert(spark, table_path(sf001, "wiki_dump"), str(tmp_path / "w"))
    assert res == res2
    pages = spark.read.parquet(str(tmp_path / "w" / "state" / "round=00002"))
    assert pages.count() == wiki.wiki_page_upsert(spark, sf001).count()


def test_readers(spark, tmp_path):
    d = str(tmp_path)
    write_text(d + "/lines", "a.txt", "x y\nz\n")
    assert sorted(tuple(r) for r in files.read_lines(spark, d + "/lines").collect()) == [
        ("a.txt", "x y"), ("a.txt", "z")]
    assert [tuple(r) for r in files.read_documents(spark, d + "/lines").collect()] == [("a.txt", "x y\nz\n")]
    write_text(d + "/vec", "v.txt", "1.0 2.0 3 1\n4 5 6 -1 \n")
    v = files.read_vectors(spark, d + "/vec", sep=" ", labelled=True).collect()
    assert [(list(r["features"]), r["label"]) for r in v] == [([1.0, 2.0, 3.0], 1.0), ([4.0, 5.0, 6.0], -1.0)]
    write_text(d + "/adj", "f.txt", "1, 2  3\r\n4,\n")
    assert sorted(tuple(r) for r in files.read_adjacency(spark, d + "/adj").collect()) == [("1", "2"), ("1", "3")]
    write_text(d + "/b", "b.txt", "a, b,,a\n\nc\n")
    got = sorted(r["items"] for r in files.read_baskets(spark, d + "/b").collect())
    assert got == [["a", "b", "a"], ["c"]]
    write_text(d + "/rel", "r.txt", "1,1,1.5\n2,0,2.5\n")
    rel = files.read_relation(spark, d + "/rel", schema=StructType.fromDDL("id int, gender boolean, height double"))
    assert sorted(tuple(r) for r in rel.collect()) == [(1, True, 1.5), (2, False, 2.5)]
    with pytest.raises(Exception):
        write_text(d + "/bad", "r.txt", "x,1,1\n")
        files.read_relation(spark, d + "/bad", schema=rel.schema).collect()
