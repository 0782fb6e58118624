"""Predict the probability that a payment fails to post or that the service rejects a request."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from http import HTTPStatus

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    least,
    lit,
    log1p,
    rint,
    signum,
    struct,
    trim,
    zeroifnull,
)

from ledgermend.functions.http_status import is_posted, is_rejected
from ledgermend.functions.json_values import with_parsed_json
from ledgermend.functions.text import ascii_lower
from ledgermend.functions.times import timestamp_literal
from ledgermend.operators.envelope import FIELDS, typed_field
from ledgermend.operators.joins import adaptive_join, lookup_join
from ledgermend.operators.responses import deduplicate_calls
from ledgermend.operators.status import get_ever_failed_ids
from ledgermend.schemas import ACCOUNT, ROUTE
from ledgermend.sources.tables import InputTables
from ledgermend.storage.sinks import write_table
from ledgermend.storage.workspace import materialize, new_folder_path

HOLDOUT_START = datetime(2025, 5, 1)

CATEGORICAL_COLUMNS = (
    *ROUTE,
    "card_type_cd",
    "payment_method_cd",
    "payment_type_cd",
    "customer_type_cd",
    "payment_schedule_cd",
    "billing_application_cd",
)
# Payment columns used as model inputs. All of them are also available in a request.
INPUT_COLUMNS = (*CATEGORICAL_COLUMNS, ACCOUNT, "payment_amt")

# Prior strength: with this many cases, an account's own rate and the global rate have equal weight.
ACCOUNT_PRIOR_CASES = 10
NUM_HASHED_FEATURES = 1 << 12

# Rejections unrelated to the request's content: it was already posted, or was rate limited.
NON_CONTENT_REJECTION_CODES = (
    HTTPStatus.CONFLICT.value,
    HTTPStatus.TOO_MANY_REQUESTS.value,
)


@dataclass(frozen=True)
class RiskModel:
    """Logistic regression on a payment's categorical codes, amount and account history.

    Codes are feature-hashed, so unseen values need no vocabulary. Per-account statistics grow with
    the data, so they are stored as a separate table and joined in, outside the regression model.
    """

    regression: LogisticRegressionModel
    accounts: DataFrame

    @classmethod
    def train(cls, cases: DataFrame, label_col: str, path: str) -> RiskModel:
        """Train on materialized rows with `INPUT_COLUMNS` and a boolean label, and save the model."""
        cases = cases.select(*INPUT_COLUMNS, col(label_col).cast("int").alias("label"))
        total, positives = cases.agg(count("*"), zeroifnull(F.sum("label"))).first()
        base_rate = (positives + 1) / (total + 2)
        residual = col("label") - base_rate
        accounts = write_table(
            cases.groupBy(ACCOUNT).agg(
                count("*").alias("cases"), F.sum(residual).alias("excess")
            ),
            f"{path}/accounts",
        )
        # Exclude each case's own label from its account statistics to avoid target leakage.
        leave_one_out = {"cases": col("cases") - 1, "excess": col("excess") - residual}
        # Add one dummy row per class so that the fit is well defined however few cases there are.
        dummy_rows = cases.sparkSession.range(2, numPartitions=1).toDF("label")
        examples = lookup_join(cases, accounts, [ACCOUNT]).withColumns(leave_one_out)
        # Collapse identical cases into one weighted row so that iterations don't scan the full data.
        features = _feature_columns()
        weighted_examples = materialize(
            examples.unionByName(dummy_rows, allowMissingColumns=True)
            .withColumns(features)
            .groupBy("label", *features)
            .count()
        )
        estimator = LogisticRegression(
            weightCol="count", regParam=0.01, maxIter=40, tol=1e-4
        )
        regression = estimator.fit(_hash_features(weighted_examples, features))
        regression.save(f"{path}/regression")
        return cls(regression, accounts)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RiskModel:
        regression = LogisticRegressionModel.load(f"{path}/regression")
        return cls(regression, spark.read.parquet(f"{path}/accounts"))

    def score(self, cases: DataFrame) -> DataFrame:
        """Add the positive-class `probability` to rows that have the `INPUT_COLUMNS`."""
        features = _feature_columns()
        featurized = adaptive_join(cases, self.accounts, [ACCOUNT]).withColumns(
            features
        )
        scored = self.regression.transform(_hash_features(featurized, features))
        probability = vector_to_array(col("probability"))[1]
        return scored.select(*cases.columns, probability.alias("probability"))


def _feature_columns() -> dict[str, Column]:
    """Return feature expressions by name. Numbers are binned so that many cases are identical."""
    amount = col("payment_amt").cast("double")
    account_risk = col("excess") / (col("cases") + ACCOUNT_PRIOR_CASES)
    return {
        **{
            f"_{name}": coalesce(ascii_lower(trim(name)), lit(""))
            for name in CATEGORICAL_COLUMNS
        },
        "_amount_size": rint(2 * least(log1p(F.abs(zeroifnull(amount))), lit(8.0))),
        "_amount_sign": coalesce(signum(amount).cast("string"), lit("")),
        "_no_account": isnull(ACCOUNT),
        "_account_record": rint(20 * account_risk),
    }


def _hash_features(df: DataFrame, feature_cols: Iterable[str]) -> DataFrame:
    hasher = FeatureHasher(numFeatures=NUM_HASHED_FEATURES, outputCol="features")
    return hasher.setInputCols(list(feature_cols)).transform(df)


def build_payment_cases(payments: DataFrame, status_changes: DataFrame) -> DataFrame:
    """Build one case per payment id: the inputs of its earliest row and whether it ever `failed`.

    Rows without a creation date are ignored.
    """
    earliest = F.min(struct("payment_create_dt", *INPUT_COLUMNS)).alias("earliest")
    first_rows = (
        payments.where(isnotnull("payment_create_dt"))
        .groupBy("payment_id")
        .agg(earliest)
    )
    failures = get_ever_failed_ids(payments, status_changes).withColumn(
        "failed", lit(True)
    )
    cases = first_rows.join(failures, "payment_id", "left").fillna({"failed": False})
    return cases.select("payment_id", "failed", "earliest.*")


def with_request_inputs(df: DataFrame, request_col: str = "request") -> DataFrame:
    """Parse `INPUT_COLUMNS` from the request JSON. Missing or wrongly typed fields become null."""
    column_to_field = {field.source: name for name, field in FIELDS.items()}
    column_to_field["payment_amt"] = "payment_amount"
    inputs = {
        column: typed_field("document", column_to_field[column])
        for column in INPUT_COLUMNS
    }
    return (
        with_parsed_json(df, "document", request_col)
        .withColumns(inputs)
        .drop("document")
    )


def build_request_cases(responses: DataFrame) -> DataFrame:
    """Build one case per call that was posted or rejected for its content, labelled `rejected`."""
    is_content_rejection = is_rejected() & ~col("status_code").isin(
        *NON_CONTENT_REJECTION_CODES
    )
    eligible = with_request_inputs(responses.where(is_posted() | is_content_rejection))
    return deduplicate_calls(
        eligible, "sent_at", is_rejected().alias("rejected"), *INPUT_COLUMNS
    )


def backtest(
    cases: DataFrame, label_col: str, time_col: str, cutoff: datetime, path: str
) -> DataFrame:
    """Train and save a model on the cases before `cutoff`, and score those at or after it."""
    cases = materialize(cases)
    is_train = col(time_col) < timestamp_literal(cutoff)
    return RiskModel.train(cases.where(is_train), label_col, path).score(
        cases.where(~is_train)
    )


def predict_posting_errors(
    spark: SparkSession, data_dir: str, hold_out_from: datetime = HOLDOUT_START
) -> DataFrame:
    """Score holdout payments for failure risk, using a model trained on earlier payments."""
    tables = InputTables(spark, data_dir)
    cases = build_payment_cases(tables.payments, tables.status_changes)
    path = new_folder_path(spark, "failure-model")
    scored = backtest(cases, "failed", "payment_create_dt", hold_out_from, path)
    return scored.select("payment_id", "failed", "probability")


def predict_request_rejection(
    spark: SparkSession, data_dir: str, hold_out_from: datetime = HOLDOUT_START
) -> DataFrame:
    """Score holdout requests for rejection risk, using a model trained on earlier requests."""
    cases = build_request_cases(InputTables(spark, data_dir).responses)
    path = new_folder_path(spark, "rejection-model")
    scored = backtest(cases, "rejected", "sent_at", hold_out_from, path)
    return scored.select("response_id", "rejected", "probability")
