"""Command-line entry points: ``python -m quarry <job> [arguments]``.

Each job reads its inputs, writes its outputs and prints a JSON summary.
Iterative jobs keep their per-round state in the folder given with --state;
running the same command again resumes after the last finished round.
"""

from __future__ import annotations

import argparse
import json

from quarry.session import build_session


def _jobs():
    from quarry.plans import (baskets, friends, matrices, patents, relations, responses, sequences,
                              text, vectors, wiki)
    return {
        "word-count": (text.run_word_count, ["input", "output"]),
        "file-versions": (text.run_latest_file_versions, ["input", "table"]),
        "wiki-pages": (wiki.run_wiki_pages, ["input", "output"]),
        "wiki-upsert": (wiki.run_wiki_page_upsert, ["input", "table"]),
        "link-graph": (wiki.run_link_graph, ["input", "output"]),
        "friend-edges": (friends.run_friend_list_parse, ["input", "edges", "quarantine"]),
        "field-count": (text.run_field_count, ["input", "output"]),
        "inverted-index": (text.run_inverted_index, ["input", "output", "?stop_words"]),
        "positional-index": (text.run_positional_index, ["input", "output"]),
        "cooccurrence": (text.run_word_cooccurrence, ["input", "output", "#window"]),
        "select": (relations.run_select, ["input", "output", "column", "value"]),
        "project": (relations.run_project, ["input", "output", "*columns"]),
        "intersect": (relations.run_intersect, ["input", "output", "first", "second"]),
        "difference": (relations.run_difference, ["input", "output", "keep"]),
        "roster-changes": (relations.run_roster_changes, ["input", "output", "old", "new"]),
        "natural-join": (relations.run_natural_join, ["a", "b", "output", "column"]),
        "citation-counts": (patents.run_citation_counts, ["input", "output"]),
        "citation-lists": (patents.run_citation_lists, ["input", "output"]),
        "citation-list-pieces": (patents.run_citation_lists_export, ["input", "output", "#size"]),
        "citation-histogram": (patents.run_citation_histogram, ["input", "output"]),
        "citation-pagerank": (patents.run_citation_pagerank, ["input", "output", "#rounds", "state"]),
        "count-by": (patents.run_count_by, ["input", "output", "column"]),
        "common-friends": (friends.run_common_friends, ["+inputs", "temp", "output"]),
        "pagerank": (wiki.run_pagerank_wiki, ["input", "output", "#rounds", "state"]),
        "matrix-multiply": (matrices.run_matrix_multiply, ["m", "n", "output"]),
        "matrix-multiply-full": (matrices.run_matrix_multiply_full_grid, ["m", "n", "output"]),
        "saved-tree": (responses.run_saved_tree, ["rules", "input", "output"]),
        "pagerank-resume": (wiki.run_pagerank_resume, ["lists", "output", "#rounds", "state"]),
        "kmeans": (vectors.run_kmeans, ["#k", "#rounds", "input", "output", "state"]),
        "kmeans-any-width": (vectors.run_kmeans_any_width, ["#k", "#rounds", "input", "output", "centers",
                                                            "state", "?id_col", "?features"]),
        "knn": (vectors.run_knn_classify, ["test", "output", "train", "#k", "state"]),
        "naive-bayes": (responses.run_naive_bayes, ["+classes", "train", "test", "output", "model",
                                                    "?id_col", "?label", "%attrs"]),
        "decision-tree": (responses.run_decision_tree, ["!domains", "data", "temp", "model"]),
        "itemsets": (baskets.run_frequent_itemsets, ["input", "#k", "#support", "output"]),
        "rules": (baskets.run_association_rules, ["input", "#support", "output"]),
        "close-vectors": (vectors.run_vectors_within_radius, ["input", "output", "#dim", "radius"]),
        "hmm-em": (sequences.run_parallel_em, ["input", "output", "#rounds", "state"]),
        "baum-welch": (sequences.run_baum_welch, ["input", "output", "#rounds", "state"]),
        "viterbi-training": (sequences.run_viterbi_training, ["input", "output", "#rounds", "state"]),
    }


def main(argv: list[str] | None = None) -> None:
    jobs = _jobs()
    parser = argparse.ArgumentParser(prog="quarry")
    parser.add_argument("--master", default=None)
    sub = parser.add_subparsers(dest="job", required=True)
    for name, (_, params) in jobs.items():
        p = sub.add_parser(name)
        for spec in params:
            key = spec.lstrip("?#*+!%")
            if spec.startswith("?"):
                p.add_argument(f"--{key.replace('_', '-')}", dest=key, default=None)
            elif spec.startswith("%"):
                p.add_argument(f"--{key}", type=lambda names: names.split(","), default=None,
                               help="names separated by commas")
            elif spec.startswith("#"):
                p.add_argument(key, type=int)
            elif spec.startswith(("*", "+")):
                p.add_argument(key, nargs="+")
            elif spec.startswith("!"):
                p.add_argument(f"--{key}", dest=key, default=None,
                               help="JSON object of attribute -> list of values")
            else:
                p.add_argument(key)
    args = parser.parse_args(argv)
    fn, params = jobs[args.job]
    values = []
    for spec in params:
        key = spec.lstrip("?#*+!%")
        v = getattr(args, key)
        if spec.startswith("!") and v is not None:
            v = json.loads(v)
        values.append(v)
    if args.job == "common-friends":
        values[0] = list(values[0])
    spark = build_session(args.master, f"quarry-{args.job}")
    result = fn(spark, *values)
    if hasattr(result, "schema"):
        result = {"rows": result.count()}
    print(json.dumps({"job": args.job, "result": result}, default=str))


if __name__ == "__main__":
    main()
