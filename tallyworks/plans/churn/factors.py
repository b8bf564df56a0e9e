"""Feature encoding, correlation and churn modeling on cleaned accounts."""

from pyspark.sql import DataFrame

from tallyworks.operators.encoding import encode_by_appearance, encode_sorted
from tallyworks.operators.models.trees import TreeModel, fit_forest_classifier
from tallyworks.operators.ordering import row_numbers
from tallyworks.operators.stats.correlation import correlation_matrix


def label_encode_accounts(accounts: DataFrame) -> DataFrame:
    """Label-encode every string attribute, including churn, as integers in sort order."""
    string_cols = [
        name
        for name, dtype in accounts.dtypes
        if dtype == "string" and name != "customer_id"
    ]
    encoded = encode_sorted(accounts, string_cols)
    return encoded.withColumns(
        {name: encoded[name].cast("int") for name in string_cols}
    )


def encoded_correlation(accounts: DataFrame) -> DataFrame:
    """Correlate all columns after encoding values by first appearance in customer ID order."""
    # IDs are unique, so row numbers serve as their codes and no lookup table is needed.
    numbered = row_numbers(accounts, [], ["customer_id"], "position").drop(
        "customer_id"
    )
    attributes = [name for name in accounts.columns if name != "customer_id"]
    encoded = encode_by_appearance(numbered, attributes, "position")
    return correlation_matrix(
        encoded.withColumnRenamed("position", "customer_id"), accounts.columns
    )


def train_churn_forest(
    accounts: DataFrame, trees: int = 100, seed: int = 42
) -> TreeModel:
    """Train a random forest churn classifier on all accounts, with all attributes as features."""
    encoded = label_encode_accounts(accounts)
    features = [
        name for name in encoded.columns if name not in ("customer_id", "churn")
    ]
    return fit_forest_classifier(
        encoded, ["customer_id"], "churn", features, trees=trees, seed=seed
    )
