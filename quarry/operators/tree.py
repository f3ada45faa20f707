"""Multiway decision trees on categorical attributes, split by gain ratio (C4.5 style, unpruned).

Equal training rows are counted and saved once, so the source is read a single
time. The tree then grows one level per pass over these. They carry the id of the
open node they sit in; one aggregation per level counts labels for every
(node, unused attribute, value). Entropies and gain ratios are computed from
those counts as DataFrame aggregates, and only each node's chosen split and
its children's label summaries reach the driver. Rows move to their child
node through a broadcast equi-join with the (node, value) -> child table;
rows that reach a leaf leave the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.bayes import unpivot
from quarry.operators.sizing import broadcast_built, broadcast_if_small
from quarry.session import scratch_path
from quarry.sources.store import RoundStore, fingerprint

RULE_SCHEMA = T.StructType([
    T.StructField("conditions", T.ArrayType(T.StructType([
        T.StructField("attr", T.StringType()), T.StructField("value", T.StringType())]))),
    T.StructField("label", T.StringType())])

_NODE = "__node__"
_COUNT = "__count__"


def _majority(label: Column, n: Column) -> Column:
    """Most frequent label, ties to the smallest label (use inside an aggregation)."""
    return F.min_by(label, F.struct(-n, label))


def node_statistics(data: DataFrame, attrs: Sequence[str], label: str = "label",
                    node: str = "node", used: str | None = None, weight: str | None = None) -> DataFrame:
    """Label counts per (node, attribute, value) -> ``node, attr, value, label, n``.

    With ``used`` (an array column of attribute names), attributes already used
    on the node's path are left out. With ``weight``, a row stands for that many.
    """
    u = unpivot(data.withColumn(_NODE, F.lit(None).cast("string")) if _NODE in attrs else data,
                attrs, [node, label] + [c for c in (used, weight) if c])
    if used:
        u = u.filter(~F.array_contains(F.col(used), F.col("attr")))
    n = F.sum(weight) if weight else F.count(F.lit(1))
    return (u.groupBy(node, "attr", "value", label).agg(n.alias("n"))
            .withColumnRenamed(node, "node").withColumnRenamed(label, "label"))


def split_scores(stats: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """Entropy, gain, split information, gain ratio and the best split of every node and attribute.

    -> ``node, attr, entropy, gain, split_info, ratio, best``. The best
    attribute has the highest ratio rounded to 12 places (ties to the earlier
    attribute) and is marked only when that ratio is above 0; attributes with
    zero split information have a null ratio.
    """
    order = F.array_position(F.array(*[F.lit(a) for a in attrs]), F.col("attr"))
    w_v = Window.partitionBy("node", "attr", "value")
    w_l = Window.partitionBy("node", "attr", "label")
    w_a = Window.partitionBy("node", "attr")
    s = (stats.withColumn("S_v", F.sum("n").over(w_v))
         .withColumn("S_l", F.sum("n").over(w_l))
         .withColumn("S", F.sum("n").over(w_a)))
    ent_v = s.groupBy("node", "attr", "value").agg(
        F.first("S_v").alias("S_v"), F.first("S").alias("S"),
        (-F.sum((F.col("n") / F.col("S_v")) * F.log2(F.col("n") / F.col("S_v")))).alias("H_v"))
    ent = (s.select("node", "attr", "label", "S_l", "S").distinct()
           .groupBy("node", "attr").agg(
               (-F.sum((F.col("S_l") / F.col("S")) * F.log2(F.col("S_l") / F.col("S")))).alias("entropy")))
    per_attr = ent_v.groupBy("node", "attr").agg(
        F.sum((F.col("S_v") / F.col("S")) * F.col("H_v")).alias("cond"),
        (-F.sum((F.col("S_v") / F.col("S")) * F.log2(F.col("S_v") / F.col("S")))).alias("split_info"))
    out = (per_attr.join(ent, ["node", "attr"])
           .withColumn("gain", F.col("entropy") - F.col("cond"))
           .withColumn("ratio", F.when(F.col("split_info") != 0,
                                       F.col("gain") / F.col("split_info")))
           .withColumn("_ord", order))
    rank = Window.partitionBy("node").orderBy(
        F.round("ratio", 12).desc_nulls_last(), F.col("_ord"))
    out = out.withColumn("_rk", F.row_number().over(rank))
    best = (F.col("_rk") == 1) & F.coalesce(F.round("ratio", 12) > 0, F.lit(False))
    return out.select("node", "attr", "entropy", "gain", "split_info", "ratio",
                      best.alias("best"), "_ord")


def child_summaries(stats: DataFrame) -> DataFrame:
    """Per (node, attr, value): rows, distinct labels and majority label -> ``node, attr, value, n, labels, majority``."""
    return stats.groupBy("node", "attr", "value").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("labels"),
        _majority(F.col("label"), F.col("n")).alias("majority"))


def _value_of(attrs: Sequence[str], attr_col: str = "_split") -> Column:
    """The row's value of the attribute named in ``attr_col``."""
    expr = None
    for a in attrs:
        cond = F.col(attr_col) == a
        expr = (F.when(cond, F.col(a).cast("string")) if expr is None
                else expr.when(cond, F.col(a).cast("string")))
    return expr


def _step(rows: DataFrame, edges: DataFrame, n_edges: int, attrs: Sequence[str],
          keep_unsplit: bool) -> DataFrame:
    """Move rows one level down a tree given as ``_parent, _split, _value, _child`` edges.

    Two equi-joins: node -> split attribute, then (node, value) -> child, both
    with tables of model size (``n_edges`` rows, built on the driver and
    broadcast when within the limit). Rows whose value has no child get a
    null node. Rows at a node without a split keep their
    node when ``keep_unsplit``, else they are dropped.
    """
    splits = broadcast_built(edges.select(F.col("_parent").alias("node"), "_split").distinct(), n_edges)
    kids = broadcast_built(edges.select(F.col("_parent").alias("_kn"),
                                        F.col("_value").alias("_kv"), "_child"), n_edges)
    how = "left" if keep_unsplit else "inner"
    r = rows.join(splits, "node", how).withColumn("_v", _value_of(attrs))
    r = r.join(kids, (F.col("node") == F.col("_kn")) & F.col("_v").eqNullSafe(F.col("_kv")), "left")
    nxt = F.when(F.col("_split").isNull(), F.col("node")).otherwise(F.col("_child"))
    cols = [c for c in rows.columns if c != "node"]
    return r.select(*cols, nxt.alias("node"))


def _move(data: DataFrame, children: tuple[DataFrame, int], attrs: Sequence[str]) -> DataFrame:
    """Send training rows to their open child node; rows reaching a leaf are dropped."""
    edges, n = children
    return _step(data, edges, n, attrs, keep_unsplit=False).filter(F.col("node").isNotNull())


def tree_fit(df: DataFrame, label: str, attrs: Sequence[str], store: RoundStore,
             domains: dict[str, list] | None = None, tree: str | None = None,
             weight: str | None = None) -> DataFrame:
    """Grow the tree on rows with a label and return one rule per leaf -> ``conditions, label``.

    ``domains`` lists each attribute's values (default: those seen in
    training, null included); every domain value of a split gets a child.
    Children are leaves when they have no rows (parent's majority), one label,
    or no attributes left (their majority). Each level is saved as one small
    record of its new rules, its open nodes and its (node, value) -> child
    edges; a rerun with the same store resumes after the last saved level, and
    a store with levels from other rows, attributes or domains is refused.

    With ``tree``, one tree is grown for each value of that column, all at the same time, and its
    rules begin with this value. With ``weight``, a row stands for that many.
    """
    spark = df.sparkSession
    keys = [*attrs, tree] if tree else list(attrs)
    path = scratch_path(spark, "tree-rows")
    (df.where(F.col(label).isNotNull())
     .groupBy(F.col(label).cast("string").alias("label"), *[F.col(k).cast("string").alias(k) for k in keys])
     .agg((F.sum(weight) if weight else F.count(F.lit(1))).alias(_COUNT)).write.parquet(path))
    rows = spark.read.parquet(path)
    store.bind({"job": "tree", "attrs": list(attrs), "tree": tree, "domains": domains, "rows": fingerprint(rows)})
    frontier: dict[int, list[tuple[str, str]]] = {0: []}
    data = rows.withColumn("node", F.lit(0).cast("long"))
    if tree:
        trees = sorted(r[0] for r in rows.select(tree).distinct().collect() if r[0] is not None)
        frontier = {i: [(tree, value)] for i, value in enumerate(trees, 1)}
        data = rows.withColumn("node", F.array_position(F.lit(trees).cast("array<string>"), F.col(tree)))
    seen = _Domains(rows, tree, domains)
    next_id = max(frontier, default=0) + 1
    saved: list[list[dict]] = []
    for level in range(1, (store.last_round() or 0) + 1):
        saved.append(store.load_rows(level))
        data = _move(data, _edges(spark, saved[-1]), attrs)
        frontier = {r["node"]: [tuple(c) for c in r["conditions"]] for r in saved[-1] if r["kind"] == "open"}
        next_id = max([next_id, *(node + 1 for node in frontier)])
    previous = None
    while frontier:
        fr = spark.createDataFrame(
            [(n, [a for a, _ in conds]) for n, conds in frontier.items()], "node long, used array<string>")
        cur = (data.join(broadcast_built(fr, len(frontier)), "node")
               .persist(StorageLevel.MEMORY_AND_DISK))
        node_major, best, summ = _level_decisions(cur, attrs)
        if previous is not None:
            previous.unpersist()
        previous = cur
        seen.find({(_tree_of(frontier[node], tree), a) for node, a in best.items()})
        out: list[dict] = []
        new_frontier: dict[int, list[tuple[str, str]]] = {}
        for node, conds in frontier.items():
            if node not in best:
                # A node without rows (only the root of an empty training set) has no label.
                out.append({"kind": "rule", "conditions": conds, "label": node_major.get(node)})
                continue
            a = best[node]
            used = {x for x, _ in conds} | {a}
            for v in seen.values[_tree_of(conds, tree), a]:
                path = conds + [(a, v)]
                n, labels, major = summ.get((node, v), (0, 0, None))
                if n == 0:
                    out.append({"kind": "rule", "conditions": path, "label": node_major[node]})
                elif labels == 1 or used.issuperset(attrs):
                    out.append({"kind": "rule", "conditions": path, "label": major})
                else:
                    new_frontier[next_id] = path
                    out.append({"kind": "child", "node": next_id, "parent": node, "attr": a, "value": v})
                    out.append({"kind": "open", "node": next_id, "conditions": path})
                    next_id += 1
        saved.append(out)
        store.save_rows(len(saved), out)
        store.commit(len(saved))
        data = _move(cur.drop("used"), _edges(spark, out), attrs)
        frontier = new_frontier
    if previous is not None:
        previous.unpersist()
    rules = [([tuple(c) for c in r["conditions"]], r["label"])
             for found in saved for r in found if r["kind"] == "rule"]
    return spark.createDataFrame(rules, RULE_SCHEMA)


def _edges(spark, rows: list[dict]) -> tuple[DataFrame, int]:
    """The (node, value) -> child edges of one saved level, as a small table, and their number."""
    kids = [(r["parent"], r["attr"], r["value"], r["node"]) for r in rows if r["kind"] == "child"]
    return spark.createDataFrame(kids, "_parent long, _split string, _value string, _child long"), len(kids)


def _tree_of(conditions: list[tuple[str, str]], tree: str | None) -> str | None:
    return conditions[0][1] if tree else None


class _Domains:
    """The values of attributes, read from the training rows only for those that split a node."""

    def __init__(self, rows: DataFrame, tree: str | None, given: dict[str, list] | None):
        self.rows, self.tree, self.given = rows, tree, given
        self.values: dict[tuple[str | None, str], list] = {}

    def find(self, wanted: set[tuple[str | None, str]]) -> None:
        """Add the values of these (tree, attribute) pairs."""
        new = wanted - self.values.keys()
        if self.given is not None:
            self.values |= {(t, a): self.given[a] for t, a in new}
        elif new:
            of = F.col(self.tree) if self.tree else F.lit(None).cast("string")
            pairs = unpivot(self.rows.withColumn(_NODE, of), sorted({a for _, a in new}), [_NODE]).distinct()
            found: dict[tuple, list] = {}
            for t, a, value in pairs.collect():
                found.setdefault((t, a), []).append(value)
            self.values |= {k: sorted(found[k], key=lambda v: (v is not None, v)) for k in new}


def _level_decisions(cur: DataFrame, attrs: Sequence[str]):
    """One pass over a level's rows -> (node majority, node's best split, its children's summaries).

    Label counts per (node, unused attribute, value) are aggregated in one
    job, with the node's own label counts riding along as a pseudo attribute.
    They are scored where they are; only the decisions reach the driver, and
    these are no more than the rules that follow from them.
    """
    # All that follows groups by node and attribute first, so it needs no further shuffle of the counts.
    stats = node_statistics(cur, [*attrs, _NODE], "label", "node", "used", _COUNT).repartition(
        "node", "attr").persist(StorageLevel.MEMORY_AND_DISK)
    real = stats.filter(F.col("attr") != _NODE)
    major = (stats.filter(F.col("attr") == _NODE).groupBy("node")
             .agg(_majority(F.col("label"), F.col("n")).alias("node_major")))
    best = split_scores(real, attrs).filter("best").select("node", "attr")
    kids = child_summaries(real).join(best, ["node", "attr"])
    rows = (major.join(kids, "node", "left")
            .select("node", "node_major", "attr", "value", "n", "labels", "majority").collect())
    stats.unpersist()
    node_major, chosen, summ = {}, {}, {}
    for r in rows:
        node_major[r["node"]] = r["node_major"]
        if r["attr"] is not None:
            chosen[r["node"]] = r["attr"]
            summ[r["node"], r["value"]] = (r["n"], r["labels"], r["majority"])
    return node_major, chosen, summ


def leaf_labels(stats: DataFrame, scores: DataFrame, node: int = 0) -> DataFrame:
    """Children of a node's best split -> ``attr, value, n, leaf, label`` (label only for pure children)."""
    chosen = scores.filter((F.col("node") == node) & F.col("best")).select("node", "attr")
    summ = child_summaries(stats.filter(F.col("node") == node))
    return summ.join(chosen, ["node", "attr"]).select(
        "attr", "value", "n", (F.col("labels") == 1).alias("leaf"),
        F.when(F.col("labels") == 1, F.col("majority")).alias("label"))


def apply_rules(df: DataFrame, rules: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """Add ``prediction``: the label of the rule whose conditions all hold, or null.

    The rules are turned into a tree of (node, value) -> child edges (model
    sized, built on the driver) and rows walk it one level per equi-join, so
    no row is compared with every rule.
    """
    spark = df.sparkSession
    rs = [([(c["attr"], c["value"]) for c in r["conditions"]], r["label"]) for r in rules.collect()]
    ids: dict[tuple, int] = {(): 0}
    edges = []
    leaf: dict[int, str] = {}
    for conds, lab in rs:
        for k, (a, v) in enumerate(conds):
            key = tuple(conds[:k + 1])
            if key not in ids:
                ids[key] = len(ids)
                edges.append((ids[tuple(conds[:k])], a, v, ids[key]))
        leaf[ids[tuple(conds)]] = lab
    depth = max((len(c) for c, _ in rs), default=0)
    if depth == 0:
        return df.withColumn("prediction", F.lit(leaf.get(0)).cast("string"))
    edge_df = spark.createDataFrame(edges, "_parent long, _split string, _value string, _child long")
    leaf_df = broadcast_built(
        spark.createDataFrame(list(leaf.items()), "node long, prediction string"), len(leaf))
    rows = df.withColumn("node", F.lit(0).cast("long"))
    for _ in range(depth):
        rows = _step(rows, edge_df, len(edges), attrs, keep_unsplit=True)
    return rows.join(leaf_df, "node", "left").drop("node")


def parse_rules(lines: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """Rules from text lines like ``3,medium&4,no:defer`` -> ``values, label``.

    A line holds conditions joined by ``&``, each an attribute's number (from 1) and its value, and
    the label after the last colon. ``values`` maps attribute names to values. Blank lines are
    skipped; any other line that is no rule raises an error.
    """
    line = F.regexp_replace("line", r"\r\z", "")
    conditions = F.filter(F.split(F.regexp_extract(line, r"(?s)\A(.*):", 1), "&"), lambda c: c != "")
    number = r"\A(\d+),"
    names = F.array(*map(F.lit, attrs))
    values = F.map_from_entries(F.transform(conditions, lambda c: F.struct(
        F.get(names, F.try_to_number(F.regexp_extract(c, number, 1), F.lit("999999999")).cast("int") - 1),
        F.regexp_replace(c, number, ""))))
    known = F.forall(conditions, lambda c: F.regexp_extract(c, number, 1).try_cast("int").between(1, len(attrs)))
    values = F.when(F.trim(line) == "", None).when(line.contains(":") & known, values).otherwise(
        F.raise_error(F.concat(F.lit("not a rule: "), line)))
    return lines.select(values.alias("values"), F.substring_index(line, ":", -1).alias("label")).where(
        "values is not null")


def match_rules(df: DataFrame, rules: DataFrame, attrs: Sequence[str]) -> DataFrame:
    """Add ``prediction``: the label of the rule whose values the row has, or null.

    Rules need not form a tree, and neither their order nor that of their conditions matters. Those
    on the same attributes are joined at once on all these values; a null in a row equals no value.
    Should several rules hold, the smallest label wins.
    """
    used = F.array_sort(F.map_keys("values"))
    groups = [r[0] for r in rules.select(used.alias("used")).distinct().collect()]
    found, labels = df, []
    for i, names in enumerate(groups):
        same = rules.where(used == F.array(*map(F.lit, names)).cast("array<string>"))
        table = same.groupBy(*[F.col("values")[n].alias(f"_{n}") for n in names]).agg(
            F.min("label").alias(f"_label{i}"))
        held = [df[n].cast("string") == table[f"_{n}"] for n in names] or [F.lit(True)]
        found = found.join(broadcast_if_small(table), reduce(and_, held), "left").drop(*(f"_{n}" for n in names))
        labels.append(f"_label{i}")
    best = F.array_min(F.array(*labels)) if labels else F.lit(None).cast("string")
    return found.withColumn("prediction", best).drop(*labels)
