"""Save and load models in native Spark ML format, for applications that don't use this package."""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import HashingTF, IDFModel, RegexTokenizer, StopWordsRemover
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import SparkSession

from doctriage.functions.text import WORD
from doctriage.model import MIN_DOC_FREQ
from doctriage.sources import files
from doctriage.sources.tables import Table

# Spark changed the hash function used by ``HashingTF`` in this major version.
_MIN_SPARK_MAJOR_VERSION = 3

_EXPECTED_STAGE_TYPES = [
    RegexTokenizer,
    StopWordsRemover,
    HashingTF,
    IDFModel,
    LogisticRegressionModel,
]

# ``RegexTokenizer`` (pattern, gaps) settings that produce the same tokens.
_WORD_PATTERNS = {(WORD, False), (r"\W", True), (r"\W+", True)}


def save(spark: SparkSession, model: PipelineModel, location: str) -> str:
    """Overwrite the model at ``location`` and return the directory for ``PipelineModel.load``."""
    return Table(spark, location).store_files(model.save)


def find_model_path(spark: SparkSession, location: str) -> str | None:
    """Return the directory of the Spark ML model at ``location``, or ``None`` if there is none."""
    if files.is_file(spark, location):
        return None
    current_version = Table(spark, location).current()
    model_dir = current_version.folder if current_version else location
    return model_dir if files.exists(spark, f"{model_dir}/metadata") else None


def load_model_fields(spark: SparkSession, model_dir: str) -> dict:
    """Load a logistic regression or pipeline model as a dict keyed by saved-model column name.

    Models trained on incompatible features are rejected.
    """
    metadata = DefaultParamsReader.loadMetadata(model_dir, spark)
    version = metadata["sparkVersion"]
    if int(version.split(".")[0]) < _MIN_SPARK_MAJOR_VERSION:
        raise ValueError(
            f"{model_dir}: Spark {version} hashed words differently; train a new model"
        )
    if not metadata["class"].endswith("PipelineModel"):
        return _get_regression_fields(LogisticRegressionModel.load(model_dir))

    stages = PipelineModel.load(model_dir).stages
    if not _has_compatible_features(stages):
        raise ValueError(
            f"{model_dir}: the pipeline builds other features; apply it with Spark ML"
        )
    _, remover, _, idf, regression = stages
    # Tokens are lowercased first, so case-sensitive stop words with uppercase letters never match.
    case_sensitive = remover.getCaseSensitive()
    stop_words = remover.getStopWords()
    return {
        **_get_regression_fields(regression),
        "stop_words": [
            word.lower()
            for word in stop_words
            if word == word.lower() or not case_sensitive
        ],
        "documents": idf.numDocs,
        "doc_freq": list(idf.docFreq),
    }


def _get_regression_fields(regression: LogisticRegressionModel) -> dict:
    return {
        "intercept": regression.intercept,
        "coefficients": regression.coefficients.toArray(),
    }


def _has_compatible_features(stages: list[Transformer]) -> bool:
    if [type(stage) for stage in stages] != _EXPECTED_STAGE_TYPES:
        return False
    tokenizer, _, hashing_tf, idf, _ = stages
    return (
        (tokenizer.getPattern(), tokenizer.getGaps()) in _WORD_PATTERNS
        and tokenizer.getToLowercase()
        and tokenizer.getMinTokenLength() == 1
        and not hashing_tf.getBinary()
        and idf.getMinDocFreq() == MIN_DOC_FREQ
    )
