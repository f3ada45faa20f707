"""Classification jobs over categorical questionnaire ``responses``: naive Bayes and decision trees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import bayes, tree
from quarry.operators.similar import similar_groups
from quarry.operators.validation import cross_validate
from quarry.session import scratch_path
from quarry.sources.files import read_lines, write_lines
from quarry.sources.store import RoundStore
from quarry.sources.tables import SCHEMAS, read_table

# Attributes in their declared order, and the declared classes in order.
ATTRS = ["region", "age_band", "income_band", "has_degree", "contact"]
CLASSES = ["accept", "defer", "decline"]


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "responses")


def _to_predict(df: DataFrame) -> DataFrame:
    return df.filter(F.col("answer").isNull())


def bayes_count_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training counts per class and per (class, attribute, value)."""
    return bayes.bayes_fit(_responses(spark, data_dir), "answer", ATTRS)


_UNPIVOT_SQL = " UNION ALL ".join(
    f"SELECT response_id, answer, '{a}' AS attr, {a} AS value FROM responses" for a in ATTRS)

BAYES_COUNT_MODEL_SQL = f"""
SELECT answer AS label, NULL AS attr, NULL AS value, CAST(count(*) AS BIGINT) AS n
FROM responses WHERE answer IS NOT NULL GROUP BY answer
UNION ALL
SELECT answer, attr, value, CAST(count(*) AS BIGINT) FROM ({_UNPIVOT_SQL}) u
WHERE answer IS NOT NULL GROUP BY answer, attr, value
"""


def bayes_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-based score of every unlabelled response for every declared class."""
    df = _responses(spark, data_dir)
    model = bayes.bayes_fit(df, "answer", ATTRS)
    return (bayes.bayes_scores(_to_predict(df), model, ATTRS, CLASSES, "response_id")
            .select("response_id", "label", "score"))


_SCORES_SQL = f"""
m AS ({BAYES_COUNT_MODEL_SQL}),
cls AS (SELECT * FROM (VALUES ('accept', 0), ('defer', 1), ('decline', 2)) t(label, pos)),
nc AS (SELECT c.label, c.pos, coalesce(m.n, 0) AS n FROM cls c LEFT JOIN m ON m.label = c.label AND m.attr IS NULL),
q AS (SELECT * FROM responses WHERE answer IS NULL),
s AS (SELECT q.response_id, nc.label, nc.pos,
             CAST(nc.n AS HUGEINT)
             {''.join(f"* coalesce((SELECT CAST(n AS HUGEINT) FROM m WHERE m.label = nc.label AND m.attr = '{a}' AND m.value IS NOT DISTINCT FROM q.{a}), 0) " for a in ATTRS)} AS exact
      FROM q, nc)
"""

BAYES_SCORES_SQL = "WITH " + _SCORES_SQL + "SELECT response_id, label, CAST(exact AS DOUBLE) AS score FROM s"


def naive_bayes_classify(spark: SparkSession, data_dir: str,
                         model_path: str | None = None) -> DataFrame:
    """Train count-based naive Bayes, save the model, reload it and predict unlabelled responses."""
    df = _responses(spark, data_dir)
    path = model_path or scratch_path(spark, "bayes-model")
    bayes.bayes_fit(df, "answer", ATTRS).write.mode("overwrite").parquet(path)
    model = spark.read.parquet(path)
    return bayes.bayes_predict(_to_predict(df), model, ATTRS, CLASSES, "response_id")


NAIVE_BAYES_CLASSIFY_SQL = "WITH " + _SCORES_SQL + """
SELECT response_id, arg_min(label, (-exact, pos)) AS label, CAST(max(exact) AS DOUBLE) AS score
FROM s GROUP BY response_id
"""


def run_naive_bayes(spark: SparkSession, classes: list[str] | None, train_path: str, test_path: str,
                    output_path: str, model_path: str, id_col: str | None = None,
                    label: str | None = None, attrs: list[str] | None = None) -> None:
    """Entry point: train on ``train_path``, save the model, predict ``test_path``, write ``id<TAB>label``.

    ``id_col``, ``label`` and ``attrs`` name the columns of any Parquet tables; by default those of the
    questionnaire. Without ``classes``,
    the labels of the training rows are the classes, in code-point order.
    """
    id_col, label, attrs = id_col or "response_id", label or "answer", attrs or ATTRS
    bayes.bayes_fit(spark.read.parquet(train_path), label, attrs).write.mode("overwrite").parquet(model_path)
    model = spark.read.parquet(model_path)
    pred = bayes.bayes_predict(spark.read.parquet(test_path), model, attrs,
                               classes or bayes.classes_of(model), id_col)
    write_lines(pred.select(F.concat_ws("\t", F.col(id_col).cast("string"), "label")), output_path)


def smoothed_bayes_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Textbook naive Bayes with add-one smoothing in log space."""
    df = _responses(spark, data_dir)
    model = bayes.bayes_fit(df, "answer", ATTRS)
    return bayes.smoothed_predict(_to_predict(df), model, ATTRS, CLASSES, "response_id")


SMOOTHED_BAYES_CLASSIFY_SQL = f"""
WITH m AS ({BAYES_COUNT_MODEL_SQL}),
cls AS (SELECT * FROM (VALUES ('accept', 0), ('defer', 1), ('decline', 2)) t(label, pos)),
nc AS (SELECT c.label, c.pos, coalesce(m.n, 0) AS n FROM cls c LEFT JOIN m ON m.label = c.label AND m.attr IS NULL),
tot AS (SELECT sum(n) AS n FROM nc),
va AS (SELECT attr, count(DISTINCT coalesce(value, chr(0) || 'null')) AS v FROM m WHERE attr IS NOT NULL GROUP BY attr),
q AS (SELECT * FROM responses WHERE answer IS NULL),
s AS (SELECT q.response_id, nc.label, nc.pos,
             ln((nc.n + 1.0) / ((SELECT n FROM tot) + 3))
             {''.join(f"+ ln((coalesce((SELECT n FROM m WHERE m.label = nc.label AND m.attr = '{a}' AND m.value IS NOT DISTINCT FROM q.{a}), 0) + 1.0) / (nc.n + (SELECT v FROM va WHERE attr = '{a}'))) " for a in ATTRS)} AS log_score
      FROM q, nc)
SELECT response_id, arg_min(label, (-log_score, pos)) AS label, max(log_score) AS log_score
FROM s GROUP BY response_id
"""


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return _responses(spark, data_dir).filter(F.col("answer").isNotNull()).select(
        F.col("answer").alias("label"), *ATTRS)


def tree_node_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label counts for every attribute value at the root of the decision tree."""
    data = _training(spark, data_dir).withColumn("node", F.lit(0))
    return tree.node_statistics(data, ATTRS).select("attr", "value", "label", "n")


TREE_NODE_STATISTICS_SQL = f"""
SELECT attr, value, answer AS label, CAST(count(*) AS BIGINT) AS n FROM ({_UNPIVOT_SQL}) u
WHERE answer IS NOT NULL GROUP BY attr, value, answer
"""


def tree_split_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entropy, gain, split information and gain ratio of each attribute at the root."""
    data = _training(spark, data_dir).withColumn("node", F.lit(0))
    return tree.split_scores(tree.node_statistics(data, ATTRS), ATTRS).select(
        "attr", "entropy", "gain", "split_info", "ratio", "best")


_ROOT_SCORES_SQL = f"""
st AS ({TREE_NODE_STATISTICS_SQL}),
tot AS (SELECT count(*) AS s FROM responses WHERE answer IS NOT NULL),
hl AS (SELECT -sum((c * 1.0 / (SELECT s FROM tot)) * log2(c * 1.0 / (SELECT s FROM tot))) AS h
       FROM (SELECT count(*) AS c FROM responses WHERE answer IS NOT NULL GROUP BY answer)),
sv AS (SELECT attr, value, sum(n) AS sv FROM st GROUP BY attr, value),
hv AS (SELECT st.attr, st.value, sv.sv, -sum((st.n * 1.0 / sv.sv) * log2(st.n * 1.0 / sv.sv)) AS hv
       FROM st JOIN sv ON st.attr = sv.attr AND st.value IS NOT DISTINCT FROM sv.value
       GROUP BY st.attr, st.value, sv.sv),
pa AS (SELECT attr, (SELECT h FROM hl) AS entropy,
              (SELECT h FROM hl) - sum((sv * 1.0 / (SELECT s FROM tot)) * hv) AS gain,
              -sum((sv * 1.0 / (SELECT s FROM tot)) * log2(sv * 1.0 / (SELECT s FROM tot))) AS split_info
       FROM hv GROUP BY attr),
ord AS (SELECT * FROM (VALUES {', '.join(f"('{a}', {i})" for i, a in enumerate(ATTRS))}) t(attr, o)),
r AS (SELECT pa.*, CASE WHEN split_info <> 0 THEN gain / split_info END AS ratio, o FROM pa JOIN ord USING (attr)),
rk AS (SELECT *, row_number() OVER (ORDER BY round(ratio, 12) DESC NULLS LAST, o) AS k FROM r)
"""

TREE_SPLIT_SCORES_SQL = "WITH " + _ROOT_SCORES_SQL + """
SELECT attr, entropy, gain, split_info, ratio, (k = 1 AND coalesce(round(ratio, 12) > 0, false)) AS best FROM rk
"""


def tree_leaf_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """For the root's best split: each value's row count, whether it is a leaf, and its label."""
    data = _training(spark, data_dir).withColumn("node", F.lit(0))
    stats = tree.node_statistics(data, ATTRS)
    return tree.leaf_labels(stats, tree.split_scores(stats, ATTRS), 0)


TREE_LEAF_LABELS_SQL = "WITH " + _ROOT_SCORES_SQL + f""",
b AS (SELECT attr FROM rk WHERE k = 1 AND coalesce(round(ratio, 12) > 0, false)),
st2 AS ({TREE_NODE_STATISTICS_SQL})
SELECT st2.attr, st2.value, CAST(sum(n) AS BIGINT) AS n, count(*) = 1 AS leaf,
       CASE WHEN count(*) = 1 THEN min(label) END AS label
FROM st2 JOIN b USING (attr) GROUP BY st2.attr, st2.value
"""


def decision_tree_fit(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Grow the unpruned gain-ratio tree on labelled responses; one rule per leaf."""
    store = RoundStore(spark, store_path or scratch_path(spark, "tree"), fresh=store_path is None)
    return tree.tree_fit(_responses(spark, data_dir), "answer", ATTRS, store)


def run_decision_tree(spark: SparkSession, domains: dict[str, list[str]] | None, data_path: str,
                      temp_path: str, model_path: str) -> None:
    """Entry point: grow the tree level by level (state under ``temp_path``) and save the rule table.

    ``domains`` gives each attribute's values; None takes the values seen in training.
    """
    data = spark.read.schema(SCHEMAS["responses"]).parquet(data_path)
    rules = tree.tree_fit(data, "answer", ATTRS, RoundStore(spark, temp_path), domains)
    rules.write.mode("overwrite").parquet(model_path)


def tree_apply_rules(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """Predict unlabelled responses with the tree grown on the labelled ones."""
    rules = decision_tree_fit(spark, data_dir, store_path)
    pred = tree.apply_rules(_to_predict(_responses(spark, data_dir)), rules, ATTRS)
    return pred.select("response_id", "prediction")


def classifier_cross_validation(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """How often each classifier gives which answer to responses it was not trained on.

    Both naive Bayes classifiers and the tree predict each fold (id modulo ``folds``) from the others.
    """
    return cross_validate(_responses(spark, data_dir), "answer", ATTRS, F.pmod("response_id", F.lit(folds)),
                          folds, CLASSES)


def similar_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal unlabelled responses with the labelled groups that differ in at most one attribute."""
    df = _responses(spark, data_dir)
    return similar_groups(_to_predict(df), df.where("answer is not null"), ATTRS, "answer")


SIMILAR_RESPONSES_SQL = f"""
WITH r AS (SELECT [{', '.join(ATTRS)}] AS p, answer, CAST(count(*) AS BIGINT) AS n FROM responses GROUP BY ALL),
d AS (SELECT q.p AS profile, l.p AS similar, l.answer,
             {' + '.join(f'CAST(q.p[{i}] IS DISTINCT FROM l.p[{i}] AS INTEGER)' for i in range(1, len(ATTRS) + 1))} AS dist,
             q.n AS to_predict, l.n AS labelled
      FROM r q JOIN r l ON q.answer IS NULL AND l.answer IS NOT NULL)
SELECT * FROM d WHERE dist <= 1
"""


def predict_from_rule_file(df: DataFrame, rule_file: str) -> DataFrame:
    """Answers of unlabelled responses by the saved rules, whose attributes count from 1 in ``ATTRS``."""
    rules = tree.parse_rules(read_lines(df.sparkSession, rule_file), ATTRS)
    return tree.match_rules(_to_predict(df), rules, ATTRS).select("response_id", "prediction")


def run_saved_tree(spark: SparkSession, rule_file: str, input_path: str, output_path: str) -> None:
    """Entry point: write ``id<TAB>prediction`` lines; the second field is empty where no rule holds."""
    df = spark.read.schema(SCHEMAS["responses"]).parquet(input_path)
    write_lines(predict_from_rule_file(df, rule_file).select(F.concat(
        F.col("response_id").cast("string"), F.lit("\t"), F.coalesce("prediction", F.lit("")))), output_path)
