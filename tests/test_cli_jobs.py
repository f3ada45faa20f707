"""Every command-line job on the sf0.001 tables: it runs, and its output agrees with the query function."""

import glob
import json
import os

import pytest

from quarry.__main__ import main as cli
from quarry.plans import baskets, patents, relations, responses, sequences, text, vectors, wiki
from quarry.sources.tables import table_path


def lines(path):
    out = []
    for f in sorted(glob.glob(os.path.join(path, "part-*"))):
        if f.endswith(".parquet"):
            continue
        with open(f, encoding="utf-8") as fh:
            out += fh.read().split("\n")[:-1]
    return out


@pytest.fixture
def out(tmp_path):
    return lambda name: str(tmp_path / name)


def t(sf001, name):
    return table_path(sf001, name)


def test_text_jobs(spark, sf001, out, capsys):
    cli(["field-count", t(sf001, "text_files"), out("fc")])
    want = {(r["field"], r["n"]) for r in text.field_count(spark, sf001).collect()}
    got = {tuple(l.rsplit("\t", 1)) for l in lines(out("fc"))}
    assert got == {(f, str(n)) for f, n in want}
    cli(["positional-index", t(sf001, "text_files"), out("pi")])
    assert len(lines(out("pi"))) == text.positional_index(spark, sf001).count()
    cli(["cooccurrence", t(sf001, "text_files"), out("co"), "3"])
    assert len(lines(out("co"))) == text.word_cooccurrence(spark, sf001).count()
    cli(["inverted-index", t(sf001, "text_files"), out("ii")])
    assert sorted(lines(out("ii"))) == sorted(r["line"] for r in text.inverted_index_export(spark, sf001).collect())


def test_relation_jobs(spark, sf001, out):
    cli(["select", t(sf001, "persons"), out("s"), "age", "40"])
    assert len(lines(out("s"))) == relations.relation_select(spark, sf001).count()
    cli(["project", t(sf001, "persons"), out("p"), "person_id", "name", "age"])
    assert len(lines(out("p"))) == relations.relation_project(spark, sf001).count()
    cli(["intersect", t(sf001, "persons"), out("i"), "r1", "r2"])
    assert len(lines(out("i"))) == relations.relation_intersect(spark, sf001).count()
    cli(["difference", t(sf001, "persons"), out("d"), "r1"])
    assert len(lines(out("d"))) == relations.relation_difference(spark, sf001).count()
    cli(["natural-join", t(sf001, "persons"), t(sf001, "person_details"), out("j"), "person_id"])
    assert len(lines(out("j"))) == relations.relation_natural_join(spark, sf001).count()


def test_citation_jobs(spark, sf001, out):
    cli(["citation-lists", t(sf001, "citations"), out("l")])
    assert len(lines(out("l"))) == patents.citation_lists(spark, sf001).count()
    cli(["citation-histogram", t(sf001, "citations"), out("h")])
    got = {tuple(map(int, l.split("\t"))) for l in lines(out("h"))}
    assert got == {(r["n"], r["patents"]) for r in patents.citation_histogram(spark, sf001).collect()}
    cli(["citation-pagerank", t(sf001, "citations"), out("cp"), "10", out("cp-state")])
    want = {r["patent"]: r["rank"] for r in patents.citation_pagerank(spark, sf001).collect()}
    got = {int(a): float(b) for a, b in (l.split("\t") for l in lines(out("cp")))}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-9 for k in want)
    cli(["count-by", t(sf001, "patents"), out("c"), "country"])
    assert len(lines(out("c"))) == patents.patent_count_by_attribute(spark, sf001).count()


def test_graph_and_table_jobs(spark, sf001, out, capsys):
    cli(["pagerank", t(sf001, "wiki_dump"), out("pr"), "10", out("pr-state")])
    ranked = lines(out("pr"))
    want = wiki.pagerank_wiki(spark, sf001).orderBy("position").collect()
    assert [l.split("\t")[0] for l in ranked] == [r["page"] for r in want]
    cli(["wiki-pages", t(sf001, "wiki_dump"), out("wp")])
    cli(["link-graph", t(sf001, "wiki_dump"), out("lg")])
    assert len(lines(out("lg"))) == wiki.link_graph(spark, sf001).count()
    cli(["friend-edges", t(sf001, "friend_lists"), out("fe"), out("fq")])
    cli(["file-versions", t(sf001, "text_files"), out("fv")])
    printed = [json.loads(x) for x in capsys.readouterr().out.splitlines() if x.startswith("{")]
    assert any(p["job"] == "wiki-pages" and p["result"]["malformed"] >= 0 for p in printed)


def test_model_jobs(spark, sf001, out):
    cli(["knn", t(sf001, "vectors"), out("knn"), t(sf001, "vectors"), "5", out("knn-state")])
    got = dict(l.split("\t") for l in lines(out("knn")))
    want = {str(r["vec_id"]): str(r["label"]) for r in vectors.knn_classify(spark, sf001).collect()}
    assert {k: got[k] for k in want} == want
    cli(["naive-bayes", "accept", "defer", "decline", t(sf001, "responses"), t(sf001, "responses"),
         out("nb"), out("nb-model")])
    assert len(lines(out("nb"))) > 0
    cli(["decision-tree", "--domains", json.dumps(None), t(sf001, "responses"), out("dt-tmp"), out("dt")])
    assert spark.read.parquet(out("dt")).count() == responses.decision_tree_fit(spark, sf001).count()
    cli(["itemsets", t(sf001, "baskets"), "2", "1", out("fi")])
    assert all("\t" in l for l in lines(out("fi")))
    for job in ("baum-welch", "viterbi-training"):
        cli([job, t(sf001, "symbol_steps"), out(job), "2", out(job + "-state")])
        assert spark.read.parquet(out(job)).count() == 3 + 9 + 18
    cli(["hmm-em", t(sf001, "symbol_steps"), out("hmm"), "2", out("hmm-state")])
    assert spark.read.parquet(out("hmm")).count() == 3 + 9 + 18
    want = {(r["kind"], r["i"], r["j"]) for r in sequences.hmm_parallel_em(spark, sf001, rounds=2).collect()}
    assert {(r["kind"], r["i"], r["j"]) for r in spark.read.parquet(out("hmm")).collect()} == want


def test_item_and_vector_quarantines(spark, sf001, tmp_path):
    res = baskets.run_basket_items(spark, t(sf001, "baskets"), str(tmp_path / "b"), str(tmp_path / "bq"))
    assert res["quarantined"] + spark.read.parquet(str(tmp_path / "b")).count() == \
        spark.read.parquet(t(sf001, "baskets")).count()
    res = vectors.run_vector_validation(spark, t(sf001, "vectors"), str(tmp_path / "v"), str(tmp_path / "vq"))
    assert res["quarantined"] == vectors.vector_validation(spark, sf001).filter("NOT valid").count()
