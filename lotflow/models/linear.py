"""Regularized linear and logistic models over SQL feature expressions, built on Spark MLlib.

Categorical features are hashed, so training needs no pass to index branches, and unseen branches can still be scored.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, get, lit, split, unwrap_udt

from lotflow.functions.columns import with_columns, named_columns
from lotflow.functions.parsing import is_finite
from lotflow.sources import files
from lotflow.sources.scratch import materialize


def finite_or(value_sql: str, default: float = 0.0) -> str:
    """Return a SQL feature expression that replaces null, NaN and infinite values with `default`."""
    return f"IF({is_finite(value_sql)}, double({value_sql}), double({default}))"


def signed_log(value_sql: str) -> str:
    """Return an asinh-scaled SQL feature expression, so an outlier quantity or cost cannot dominate a model."""
    return f"asinh({finite_or(value_sql)})"


@dataclass(frozen=True)
class LinearSpec:
    """The features, label and hyperparameters of a linear model.

    Attributes:
        features: SQL expressions by feature name. Strings are categorical; numeric values must be finite.
        label: A SQL expression for the target. Rows with a null label are excluded from training.
        is_binary: Whether the label is boolean, in which case the model predicts its probability.
        untrained: The fallback prediction when there is no training data.
        ridge: The L2 regularization strength, as an equivalent number of training rows.
        width: The number of hash buckets for categorical features.
    """

    features: Mapping[str, str]
    label: str
    is_binary: bool
    untrained: float
    ridge: float = 5.0
    width: int = 1024

    def examples(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Materialize the features and labels of the labelled rows."""
        labelled_df = df.select(
            *passthrough_cols,
            *named_columns(**self._inputs(), label=f"double({self.label})"),
        )
        return materialize(labelled_df.filter(is_finite("label")))

    def fit(self, training_df: DataFrame) -> PipelineModel | None:
        """Train on the output of `examples`. Return None if it is empty."""
        row_count = training_df.count()
        if row_count == 0:
            return None
        categorical_cols = [
            name
            for name, dtype in training_df.dtypes
            if name in self._inputs() and dtype == "string"
        ]
        numeric_cols = [name for name in self._inputs() if name not in categorical_cols]
        hasher = FeatureHasher(
            inputCols=categorical_cols, outputCol="categories", numFeatures=self.width
        )
        assembler = VectorAssembler(
            inputCols=[*numeric_cols, "categories"], outputCol="features"
        )
        if self.is_binary:
            estimator = LogisticRegression(family="binomial", tol=1e-4)
        else:
            estimator = LinearRegression(solver="normal")
        estimator.setRegParam(self.ridge / row_count).setStandardization(False)
        return Pipeline(stages=[hasher, assembler, estimator]).fit(training_df)

    def train_and_store(self, df: DataFrame, path: str) -> PipelineModel | None:
        """Train on `df`, save a new model version under `path`, and return it as loaded by `load_latest_model`."""
        model = self.fit(self.examples(df))
        if model is None:
            return None
        spark = df.sparkSession
        existing_versions = (
            int(folder.rpartition("-")[2])
            for folder in files.glob_paths(spark, f"{path}/version-*")
        )
        version_path = f"{path}/version-{max(existing_versions, default=0) + 1:06d}"
        model.save(version_path)
        files.write_text(spark, f"{version_path}/_SUCCESS")
        return load_latest_model(spark, path)

    def weigh(
        self,
        model: PipelineModel | None,
        df: DataFrame,
        categorical_features: Sequence[str],
        output_col: str,
    ) -> DataFrame:
        """Add `output_col` with each row's sum of model coefficients for the given `categorical_features`."""
        if model is None:
            return df.withColumn(output_col, lit(0.0))
        hasher, _, linear_model = model.stages
        inputs = {
            f"feature_{name}": self.features[name] for name in categorical_features
        }
        num_buckets = hasher.getNumFeatures()
        subset_hasher = FeatureHasher(
            inputCols=list(inputs), outputCol="categories", numFeatures=num_buckets
        )
        hashed_df = subset_hasher.transform(with_columns(df, **inputs)).withColumn(
            "categories", unwrap_udt("categories")
        )
        weights_csv = ",".join(
            map(repr, linear_model.coefficients.toArray()[-num_buckets:].tolist())
        )
        weights = split(lit(weights_csv), ",").cast("array<double>")
        terms = (
            weights[get("categories.indices", i)] * get("categories.values", i)
            for i in range(len(inputs))
        )
        return hashed_df.select(
            *df.columns,
            sum(coalesce(term, lit(0.0)) for term in terms).alias(output_col),
        )

    def predict(
        self,
        model: PipelineModel | None,
        df: DataFrame,
        output_col: str,
        weighed: str | None = None,
    ) -> DataFrame:
        """Add the model's prediction as `output_col`.

        `weighed` optionally names a column with the output of `weigh`, summed over all categorical features. This skips
        vector assembly, so scoring a join is much cheaper if `weigh` is applied to each side before joining.
        """
        if model is None:
            return df.withColumn(output_col, lit(self.untrained))
        if weighed:
            return with_columns(df, **{output_col: self._formula(model, weighed)})
        prediction = (
            vector_to_array(col("probability"))[1]
            if self.is_binary
            else col("prediction")
        )
        return model.transform(with_columns(df, **self._inputs())).select(
            *df.columns, prediction.alias(output_col)
        )

    def _formula(self, model: PipelineModel, weighed: str) -> str:
        _, assembler, linear_model = model.stages
        numeric_weights = zip(
            assembler.getInputCols()[:-1], linear_model.coefficients.toArray().tolist()
        )
        terms = [
            f"({self._inputs()[name]}) * double('{weight!r}')"
            for name, weight in numeric_weights
        ]
        margin = " + ".join([*terms, weighed, f"double('{linear_model.intercept!r}')"])
        return f"1 - 1 / (1 + exp({margin}))" if self.is_binary else margin

    def _inputs(self) -> dict[str, str]:
        return {f"feature_{name}": sql for name, sql in self.features.items()}


def load_latest_model(spark: SparkSession, path: str) -> PipelineModel:
    """Load the latest complete model under `path`. Earlier versions are retained, so a failed retraining loses nothing."""
    return PipelineModel.load(
        max(files.glob_paths(spark, f"{path}/version-*/_SUCCESS")).removesuffix(
            "/_SUCCESS"
        )
    )
