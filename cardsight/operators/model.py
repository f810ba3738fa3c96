"""The fraud classifier: one MLlib pipeline shared by training and scoring.

Features are selected by name, never by position: amount, loc_delta_t_minus_1 and
time_delta_t_minus_1 (null numbers become 0), plus country and cc_type encoded as
integer codes fitted on the training rows. The fill, the encoders, the assembler
and the boosted trees are stages of one PipelineModel, so the saved model carries
its encoders and scoring applies exactly the training transforms.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsight.operators.transforms import class_weights
from cardsight.operators.views import FeatureView

# The fraud model's view: transaction features of the card at the label time and
# the card type from its profile, used for training and scoring alike.
FRAUD_VIEW = FeatureView(name="fraud_transactions", version=1,
                         features=("amount", "country", "loc_delta_t_minus_1", "time_delta_t_minus_1"),
                         dimension_cols=("cc_type",))
NUMERIC_INPUTS = ["amount", "loc_delta_t_minus_1", "time_delta_t_minus_1"]
CATEGORICAL_INPUTS = ["country", "cc_type"]
MODEL_INPUTS = FRAUD_VIEW.columns
LABEL = FRAUD_VIEW.label
#: Training rows that one task reads in each pass.
ROWS_PER_TASK = 250_000
#: Models that are fitted at the same time; each keeps its training rows cached.
FITS_AT_ONCE = 3


def model_input(df: DataFrame, with_label: bool = True, extra: list[str] | None = None) -> DataFrame:
    """The model's feature columns by name (key and event time dropped), followed
    by the label and `extra` columns when asked. The same for training and scoring."""
    cols = list(MODEL_INPUTS) + ([LABEL] if with_label else []) + list(extra or [])
    return df.select(*cols)


def build_pipeline(train: DataFrame, seed: int = 42, more_numbers: Sequence[str] = ()) -> Pipeline:
    """The stages, with the encoders fitted on `train` first: the trees need a bin for each
    category, however many there are, and one for those not seen in training. `more_numbers`
    are further numeric columns to learn from."""
    numbers = [*NUMERIC_INPUTS, *more_numbers]
    fill = SQLTransformer(statement="SELECT *, " + ", ".join(
        f"coalesce(CAST({c} AS DOUBLE), 0D) AS _f_{c}" for c in numbers) + " FROM __THIS__")
    codes = StringIndexer(inputCols=CATEGORICAL_INPUTS, outputCols=[f"_c_{c}" for c in CATEGORICAL_INPUTS],
                          stringOrderType="alphabetAsc", handleInvalid="keep").fit(train)
    bins = max(64, *(len(labels) + 1 for labels in codes.labelsArray))
    assemble = VectorAssembler(inputCols=[f"_f_{c}" for c in numbers] + [f"_c_{c}" for c in CATEGORICAL_INPUTS],
                               outputCol="_features")
    gbt = GBTClassifier(featuresCol="_features", labelCol="_label", weightCol="_weight",
                        predictionCol="_prediction", seed=seed, maxBins=bins)
    gbt.setProbabilityCol("_probability").setRawPredictionCol("_raw")
    return Pipeline(stages=[fill, codes, assemble, gbt])


def fit(train: DataFrame, seed: int = 42, more_numbers: Sequence[str] = ()) -> PipelineModel:
    """Fit encoders and boosted trees on training rows only. Classes are weighted
    inversely to their frequency (tiny per-class table, broadcast) so the rare
    fraud class counts as much as the common one."""
    rows = train.where(F.col(LABEL).isNotNull())
    weights = class_weights(rows, LABEL).select(LABEL, F.col("weight").alias("_weight"))
    data = (rows.join(F.broadcast(weights), LABEL)
            .withColumn("_label", F.col(LABEL).cast("double")))
    count = rows.count()
    if count > ROWS_PER_TASK:
        # Compressed files hold many more rows than a task should keep in memory for all the trees.
        data = data.repartition(max(ceil(count / ROWS_PER_TASK), train.sparkSession.sparkContext.defaultParallelism))
    return build_pipeline(data, seed, more_numbers).fit(data)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add `prediction` (0 or 1, bigint) and `probability` (fraud probability)."""
    out = model.transform(df)
    return (out.withColumn("prediction", F.col("_prediction").cast("long"))
               .withColumn("probability", vector_to_array("_probability")[1])
               .drop(*[c for c in out.columns if c.startswith("_")]))


def in_parallel(spark: SparkSession, trials: Sequence[Callable[[], object]]) -> list:
    """The results of independent trials, in order. A fit is hundreds of short jobs in a row, so
    trials side by side fill the cores that one of them leaves idle."""
    with ThreadPool(FITS_AT_ONCE) as pool:
        return pool.map(lambda trial: trial(), [inheritable_thread_target(spark)(t) for t in trials], chunksize=1)
