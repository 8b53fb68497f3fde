"""Classification by a Spark ML model trained on the moderators' labels."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from moderato.classifiers.base import LocalClassifier
from moderato.files import Folder, make_staging_name
from moderato.scratch import cached

TOXICITY_THRESHOLD = 0.5

# Split words into subword tokens of up to three letters, so the model also recognises inflected and obfuscated
# forms of words seen in training.
_SUBWORD_PATTERN = r"\p{L}{1,3}"


@dataclass(frozen=True)
class ToxicityModel(LocalClassifier):
    """Wraps any fitted pipeline that reads `text` and writes a two-class `probability`."""

    pipeline: PipelineModel
    version: int | None = None

    reads_once = True

    @classmethod
    def fit(
        cls, examples: DataFrame, num_features: int = 2**16, tolerance: float = 1e-4
    ) -> "ToxicityModel":
        """Fit a logistic regression that predicts `is_toxic` from `text`.

        Training stops when the relative change in loss falls below `tolerance`. Feature hashing keeps the model
        size independent of the data.
        """
        feature_stages = [
            RegexTokenizer(
                inputCol="text",
                outputCol="pieces",
                pattern=_SUBWORD_PATTERN,
                gaps=False,
            ),
            HashingTF(
                inputCol="pieces",
                outputCol="features",
                numFeatures=num_features,
                binary=True,
            ),
        ]
        estimator = LogisticRegression(
            maxIter=10_000, tol=tolerance, regParam=0.001, standardization=False
        )
        labelled = examples.select("text", col("is_toxic").alias("label"))
        with cached(
            PipelineModel(feature_stages)
            .transform(labelled)
            .select("features", "label")
        ) as training_data:
            return cls(PipelineModel([*feature_stages, estimator.fit(training_data)]))

    def score(self, df: DataFrame) -> DataFrame:
        """Add `score`, the probability that the whole `text` is toxic."""
        toxic_probability = vector_to_array(col("probability"))[1]
        return self.pipeline.transform(df).select(
            *df.columns, toxic_probability.alias("score")
        )

    def classify(self, messages: DataFrame) -> DataFrame:
        """Add the standard classification columns, plus `score` (null for blank texts) and `model_version`."""
        scored = self.score(messages).withColumns(
            {
                "score": when(~col("blank"), col("score")),
                "model_version": lit(self.version).cast("int"),
            }
        )
        return self.label(scored, col("score") >= TOXICITY_THRESHOLD)


class ModelStore:
    """A directory of versioned models, each saved with its preprocessing stages. Saved versions are immutable."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def versions(self) -> list[int]:
        return sorted(int(name) for name in self._folder.names() if name.isdecimal())

    def save(self, model: ToxicityModel) -> int:
        """Save the model as the next version, which becomes visible only once fully written."""
        staging_name = make_staging_name()
        model.pipeline.save(self._folder / staging_name)
        version = max(self.versions(), default=0) + 1
        self._folder.move(staging_name, str(version))
        return version

    def load(self, version: int | None = None) -> ToxicityModel:
        """Load a model version, defaulting to the latest."""
        versions = self.versions()
        version = max(versions, default=1) if version is None else version
        if version not in versions:
            raise FileNotFoundError(
                f"{self._folder.path} holds no model version {version}"
            )
        return ToxicityModel(PipelineModel.load(self._folder / str(version)), version)
