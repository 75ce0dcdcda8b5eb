"""An interpretable logistic regression model for comparison with the boosted trees."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame

from holdfast.functions.feature_formulas import LEAKING_INPUTS
from holdfast.functions.literals import double, identifier
from holdfast.models.boosting import FEATURES, require_both_classes, with_feature_vector
from holdfast.operators.preparation import class_counts, impute_zero
from holdfast.schema import LABELS, MEASURES, check_horizon
from holdfast.sources.tables import create_local_dataframe

LINEAR_INPUTS = tuple(name for name in MEASURES if name not in LEAKING_INPUTS)


def logistic_coefficients(
    train: DataFrame,
    feature_cols: Sequence[str] = LINEAR_INPUTS,
    horizon: str = "7day",
    l2_penalty: float = 0.005,
) -> DataFrame:
    """Return the fitted intercept and the change in churn log-odds per standard deviation of each feature.

    The fit minimises the mean log loss plus ``l2_penalty`` times the sum of the squared coefficients. Missing values
    are imputed with 0, and a constant feature gets a coefficient of 0.
    """
    label = LABELS[check_horizon(horizon)]
    cols = list(map(identifier, feature_cols))
    require_both_classes(class_counts(train, [horizon]))
    imputed = impute_zero(train.select(label, *feature_cols), feature_cols)
    moments = imputed.selectExpr(
        *(f"array(avg({x}), if(min({x}) < max({x}), stddev({x}), 0))" for x in cols)
    ).first()
    standardized = [
        (
            f"({name} - {double(mean)}) / {double(stddev)} AS {name}"
            if stddev
            else f"0D AS {name}"
        )
        for name, (mean, stddev) in zip(cols, moments, strict=True)
    ]
    # Double the penalty because MLlib halves its L2 term.
    estimator = LogisticRegression(
        featuresCol=FEATURES,
        labelCol=label,
        regParam=2 * l2_penalty,
        standardization=False,
        tol=1e-8,
        maxIter=500,
    )
    model = estimator.fit(
        with_feature_vector(imputed.selectExpr(label, *standardized), feature_cols)
    )
    terms = [
        *zip(feature_cols, model.coefficients.toArray(), strict=True),
        ("intercept", model.intercept),
    ]
    return create_local_dataframe(
        train.sparkSession, terms, "term string, coefficient double"
    )
