"""Predict a permit's destination type from its other fields.

The model is categorical naive Bayes. Its strongest feature, the destination's code, has one value per site, so the
model is stored as a table of counts and joined to the permits instead of being held in memory on one machine.
Training and prediction are deterministic.
"""

from pyspark.sql import DataFrame

from droveway.frames.columns import clean_columns
from droveway.frames.grouping import summarize
from droveway.frames.joins import checkpoint_and_lookup, lookup
from droveway.frames.scratch import checkpoint, checkpoint_and_measure
from droveway.functions.dates import date_from_parts
from droveway.functions.livestock import site_type
from droveway.functions.numbers import parse_integer_code
from droveway.functions.sql import literal, literals
from droveway.vocabulary import SITE_TYPES

_DEST_CODE_COLUMNS = ["dest_sit", "dest_producer", "dest_adm2", "dest_adm3"]
_FEATURES = (
    "concat(dest_sit IS NULL, dest_adm3 IS NULL, coalesce(length(string(dest_producer)), 0))",
    "string(dest_producer)",
    "concat(dest_producer, '/', dest_adm2)",
    "origin_type",
)


def predict_destination_type(permits: DataFrame, train_before: int = 2024) -> DataFrame:
    """Return ``label`` and ``predicted_type`` for every permit outside the training set.

    The training set is the labelled permits from years before ``train_before``. The label is the destination type if
    it is a known site type, otherwise null.
    """
    move_date = date_from_parts("move_year", "move_month", "move_day")
    selected = permits.selectExpr(
        "row_id",
        "origin_type",
        "dest_type",
        *_DEST_CODE_COLUMNS,
        f"{move_date} AS move_date",
    )
    cleaned = clean_columns(
        clean_columns(selected, ["origin_type", "dest_type"], site_type),
        _DEST_CODE_COLUMNS,
        parse_integer_code,
    )
    is_labelled = f"dest_type IN ({literals(SITE_TYPES)})"
    count_exprs = {
        label: f"count_if(training AND label = {literal(label)})"
        for label in SITE_TYPES
    }
    examples, *class_counts = checkpoint_and_measure(
        cleaned.selectExpr(
            "row_id",
            f"IF({is_labelled}, dest_type, NULL) AS label",
            f"coalesce({is_labelled} AND year(move_date) < {train_before}, false) AS training",
            f"array({', '.join(_FEATURES)}) AS features",
        ),
        *count_exprs.values(),
    )
    priors = {
        label: count / sum(class_counts)
        for label, count in zip(SITE_TYPES, class_counts)
        if count
    }
    if not priors:
        return examples.selectExpr("row_id", "label", "string(NULL) AS predicted_type")

    # Aggregate by feature vector so that busy destinations and common values do not cause skew.
    feature_counts = checkpoint(
        summarize(examples, ["features"], asked="bool_or(NOT training)", **count_exprs)
    )
    predictions = _verdicts(feature_counts, priors).hint("merge")
    return lookup(examples.filter("NOT training"), predictions, ["features"]).select(
        "row_id", "label", "predicted_type"
    )


def _verdicts(feature_counts: DataFrame, priors: dict[str, float]) -> DataFrame:
    """Return the ``predicted_type`` for each ``features`` vector flagged as ``asked``.

    Features are joined separately, so low-cardinality ones can be broadcast regardless of the size of the others.
    """
    total_expr = " + ".join(priors)
    scored = feature_counts.filter("asked").select("features")
    evidence_expr = f"struct({', '.join(f'{_evidence(label, total_expr, prior)} AS {label}' for label, prior in priors.items())})"
    for i in range(len(_FEATURES)):
        value_expr = f"features[{i}] AS value"
        training_counts = feature_counts.filter(
            f"{total_expr} > 0 AND features[{i}] IS NOT NULL"
        )
        model = summarize(
            training_counts, [value_expr], **{f"evidence{i}": evidence_expr}
        )
        scored = checkpoint_and_lookup(
            scored.selectExpr("*", value_expr), model, ["value"], unique="features"
        ).drop("value")

    def build_score_expr(label: str, prior: float) -> str:
        terms = (f"coalesce(evidence{i}.{label}, 0)" for i in range(len(_FEATURES)))
        return f"struct({' + '.join(terms)} + {_log_units(f'{prior}D')} AS score, {literal(label)} AS name)"

    scores = ", ".join(
        build_score_expr(label, prior) for label, prior in priors.items()
    )
    return scored.selectExpr(
        "features", f"array_max(array({scores})).name AS predicted_type"
    )


def _evidence(label: str, total_expr: str, prior: float) -> str:
    """Return SQL for ``ln(P(label | value) / P(label))``, smoothed with one pseudo-count split by the priors."""
    return _log_units(f"(sum({label}) + {prior}D) / (sum({total_expr}) + 1) / {prior}D")


def _log_units(ratio: str) -> str:
    """Return SQL for the natural log in integer millionths, so sums do not depend on the order of addition."""
    return f"bigint(round(1e6 * ln({ratio})))"


def accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled held-out permits and the fraction predicted correctly."""
    return summarize(
        predictions.filter("label IS NOT NULL"),
        [],
        labelled="count(*)",
        accuracy="avg(int(label <=> predicted_type))",
    )
