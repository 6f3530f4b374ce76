"""A fraud model that uses only stateless, per-transaction features, so it can score a stream."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, isnotnull, try_divide

from cardlake.frames import stacked
from cardlake.functions.flags import NO, is_fraud, is_labelled
from cardlake.operators.ordered import with_preceding_aggregates
from cardlake.storage.scratch import ScratchScope, materialize

# Every feature has low cardinality and a default for null, so any row can be scored.
_FEATURES = {
    "f_hour": r"coalesce(string(try_cast(regexp_extract(time, r'^ *(\d\d?):', 1) AS INT)), '?')",
    "f_night": r"coalesce(time RLIKE r'^ *0?[0-4]:', false)",
    "f_size": "ifnull(string(try_cast(sign(amount) * ceil(2 * ln(1 + abs(amount))) AS INT)), '?')",
    "f_excess": "coalesce(floor(ln(least(greatest(amount, 20), 1e308D) / 20)), 0)",
    "f_card_use": "coalesce(lower(use_chip), '?')",
    "f_category": "coalesce(mcc, '?')",
    "f_failed": f"coalesce(errors <> '{NO}', false)",
}
_NUM_HASHED_FEATURES = 1 << 11
_MAX_ITERATIONS = 25

# Regularization strength, as an equivalent number of rows. It matters when labels are scarce.
_PRIOR_ROWS = 20


class FraudModel:
    """Feature pipeline and logistic regression on hour, amount, card use, category and failure."""

    def __init__(self, pipeline: PipelineModel):
        self._stages = pipeline

    @classmethod
    def train(cls, transactions: DataFrame, path: str) -> "FraudModel":
        """Train on all labelled rows in one pass and save the model to `path`, which must not exist.

        Rows with identical features and label are aggregated into one weighted example. The model
        is the same, but the solver iterates over distinct combinations instead of the full data.
        """
        feature_sql = ", ".join(f"{expr} AS {name}" for name, expr in _FEATURES.items())
        featurizer = SQLTransformer(statement=f"SELECT *, {feature_sql} FROM __THIS__")
        hasher = FeatureHasher(
            inputCols=list(_FEATURES),
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        )
        labelled = featurizer.transform(transactions.filter(is_labelled()))
        examples = labelled.groupBy(
            *_FEATURES, is_fraud().cast("long").alias("label")
        ).count()
        # One featureless example per label keeps the model defined when a label never occurs.
        prior = transactions.sparkSession.sql(
            "SELECT explode(array(0L, 1L)) AS label, 1L AS count"
        )
        with ScratchScope():
            examples = materialize(stacked([examples, prior]).hint("rebalance"))
            estimator = LogisticRegression(
                weightCol="count",
                regParam=_PRIOR_ROWS / examples.agg(F.sum("count")).first()[0],
                maxIter=_MAX_ITERATIONS,
            )
            PipelineModel(
                [featurizer, hasher, estimator.fit(hasher.transform(examples))]
            ).save(path)
        # Reload to drop the training summary, which cannot be serialized to executors.
        return cls.load(path)

    @classmethod
    def load(cls, path: str) -> "FraudModel":
        return cls(PipelineModel.load(path))

    @property
    def uid(self) -> str:
        return self._stages.uid

    def score(self, records: DataFrame) -> DataFrame:
        """Add `fraud_score`, the estimated probability of fraud. The label is not used."""
        score = vector_to_array(col("probability"))[1].alias("fraud_score")
        return self._stages.transform(records).select(*records.columns, score)


def area_under_roc(scored: DataFrame, score_col: str) -> float | None:
    """Return the ROC AUC over the labelled rows, or None unless both classes are present.

    Scores equal to six decimal places are treated as ties and count as half.
    """
    score_buckets = (
        scored.filter(is_labelled() & isnotnull(score_col))
        .groupBy(floor(col(score_col) * 1_000_000).alias("level"))
        .agg(
            count_if(is_fraud()).alias("frauds"), count_if(~is_fraud()).alias("others")
        )
    )
    ranked = with_preceding_aggregates(
        score_buckets, [], "level", sums={"others_below": col("others")}
    )
    concordant_pairs = F.sum(col("frauds") * (col("others_below") + col("others") / 2))
    return ranked.agg(
        try_divide(try_divide(concordant_pairs, F.sum("frauds")), F.sum("others"))
    ).first()[0]
