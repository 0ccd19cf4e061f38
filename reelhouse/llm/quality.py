"""Quality scores from a sparse ensemble of rules over text statistics.

Trees are grown on labelled documents, every path from a root to a node
becomes a rule ("few distinct words and long lines"), and a lasso logistic
regression keeps the rules that matter and weighs them. The result is a plain
column expression.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.common import WHITE_SPACE, WORD, shared_table

Condition = tuple[str, str, float]


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text; a null text counts as empty, and shares of nothing are 0."""
    text = F.coalesce(text, F.lit(""))

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern)).cast("double")

    def share(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole).otherwise(0.0)

    chars, words, lines = F.length(text).cast("double"), count(WORD), count(r"[^\n]+")
    return {
        "words": words,
        "word_length": share(chars, words),
        "distinct_words": share(F.size(F.array_distinct(F.split(text, WHITE_SPACE))).cast("double"), words),
        "distinct_lines": share(F.size(F.array_distinct(F.split(text, "\n"))).cast("double"), lines),
        "line_words": share(words, lines),
        "ended_lines": share(count(r"[.!?…:;\"»”)][\x20\x09\x0D]*(?:\n|$)"), lines),
        "symbols": share(count(r"[#$%&*+<=>@^_|~{}\[\]\\!]"), chars),
        "capitals": share(count(r"\p{Lu}"), chars),
        "digits": share(count(r"[0-9]"), chars),
        "short_words": share(count(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]{1,3}(?![^\x20\x09-\x0D])"), words),
    }


@dataclass(frozen=True)
class Rule:
    """Conditions (statistic, ``<=`` or ``>``, bound) that hold together, and the weight if they do."""

    conditions: tuple[Condition, ...]
    weight: float = 0.0

    def holds(self) -> Column:
        tests = [F.col(name) <= bound if sign == "<=" else F.col(name) > bound for name, sign, bound in self.conditions]
        met = tests[0]
        for test in tests[1:]:
            met = met & test
        return F.when(met, 1.0).otherwise(0.0)


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules and an intercept."""

    intercept: float
    rules: tuple[Rule, ...] = ()

    def score(self) -> Column:
        """The probability of label 1, from columns named as in ``text_statistics``."""
        total = F.lit(self.intercept)
        for rule in self.rules:
            total = total + rule.holds() * rule.weight
        return 1 / (1 + F.exp(-total))


def tree_rules(described: str, names: list[str]) -> list[Rule]:
    """A rule for every path from a root in the printed form of a forest, each once."""
    found: dict[tuple[Condition, ...], None] = {}
    path: list[tuple[int, Condition]] = []
    for line in described.splitlines():
        step = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if not step:
            continue
        depth = len(step[1])
        path = [(d, c) for d, c in path if d < depth] + [(depth, (names[int(step[2])], step[3], float(step[4])))]
        found[tuple(sorted({c for _, c in path}))] = None
    return [Rule(conditions) for conditions in found]


def fit_rules(examples: DataFrame, label_col: str = "label", trees: int = 20, depth: int = 3, penalty: float = 0.001) -> RuleEnsemble:
    """Learn rules from ``examples``: statistics and a label (0 or 1; other labels and null are passed over).

    Without examples of both labels the ensemble has no rules and gives
    every text the share of label 1, one example of each added.
    """
    names = [c for c in examples.columns if c != label_col]
    known = examples.filter(F.col(label_col).isin(0, 1)).withColumn("label_value", F.col(label_col).cast("double"))
    good, bad = known.agg(F.count_if(F.col("label_value") == 1), F.count_if(F.col("label_value") == 0)).first()
    if not good or not bad:
        return RuleEnsemble(math.log((good + 1) / (bad + 1)))
    rows = known.select("label_value", array_to_vector(F.array(*names)).alias("statistics"), *names)
    grower = RandomForestClassifier(
        labelCol="label_value", featuresCol="statistics", numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.5", seed=7
    )
    rules = tree_rules(grower.fit(rows).toDebugString, names)
    if not rules:
        return RuleEnsemble(math.log((good + 1) / (bad + 1)))
    hits = rows.select("label_value", array_to_vector(F.array(*[r.holds() for r in rules])).alias("rules"))
    lasso = LogisticRegression(labelCol="label_value", featuresCol="rules", elasticNetParam=1.0, regParam=penalty, maxIter=60)
    fitted = lasso.fit(hits)
    weighted = [Rule(r.conditions, float(w)) for r, w in zip(rules, fitted.coefficients.toArray(), strict=True) if w]
    return RuleEnsemble(float(fitted.intercept), tuple(weighted))


def quality_scores(docs: DataFrame, labels: DataFrame, learn_from: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Score every text (0 to 1, higher for label 1) after learning from labelled ones.

    ``labels`` gives some ids their label; only rows where ``learn_from`` (a
    condition on the id column) holds are learned from. Returns the id and
    ``score`` of every row of ``docs``, repeated rows included. Scores depend on the
    text alone. Rows with a null id are scored but never learned from. Statistics are
    computed once and serve both learning and scoring.
    """
    statistics = text_statistics(F.col(text_col))
    rows = shared_table(docs.select(F.col(id_col).alias("row_id"), *(c.alias(n) for n, c in statistics.items())), "text-statistics")
    lessons = labels.filter(learn_from).select(F.col(id_col).alias("row_id"), F.col(label_col).alias("label"))
    examples = shared_table(rows.join(lessons, "row_id").drop("row_id"), "quality-examples")
    ensemble = fit_rules(examples)
    return rows.select(F.col("row_id").alias(id_col), ensemble.score().alias("score"))
