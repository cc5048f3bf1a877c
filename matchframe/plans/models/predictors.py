"""Train score, win and cover models and save them alongside their evaluation metrics."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.plans.models import learners
from matchframe.plans.models.learners import Learner
from matchframe.plans.models.matrices import Matrix
from matchframe.plans.models.training import ModelSet, train_and_score
from matchframe.session import create_local_dataframe
from matchframe.sources.csv_files import export_csv
from matchframe.sources.folders import Folder

EXTREME_WEIGHTS, TOP_IMPORTANCES = 10, 40

_SIDES = ("home", "away")


def build_score_learners(
    families: Mapping[str, Callable[[str], Learner]],
) -> dict[str, Learner]:
    """Build `<name>_home` and `<name>_away` learners for each model family.

    Each side needs its own learner because MLlib regressors have a single output.
    """
    return {
        f"{name}_{side}": family(f"{side}_team_score")
        for name, family in families.items()
        for side in _SIDES
    }


def predict_scores(
    matrix: Matrix, families: Mapping[str, Callable[[str], Learner]], folder: Folder
) -> DataFrame:
    """Predict both scores, one row per model family and game, and report train and test errors."""
    scored_df = train_and_score(
        matrix, build_score_learners(families), folder / "models"
    )
    predictions = unpivot_by_model(
        scored_df, families, home_score_pred="_home", away_score_pred="_away"
    )
    predictions = predictions.selectExpr(
        "*", "home_score_pred - away_score_pred AS margin_pred"
    )
    metrics_df = predictions.groupBy("model_name", "split_name").agg(
        F.expr("count(1) AS games"),
        *[
            F.expr(f"avg(abs({side}_score_pred - {side}_team_score)) {side}_mae")
            for side in _SIDES
        ],
        F.expr("avg(abs(margin_pred - home_point_diff)) AS margin_mae"),
        F.expr("sqrt(avg(pow(margin_pred - home_point_diff, 2))) AS margin_rmse"),
        F.expr(
            "avg(int((margin_pred > 0) = (home_point_diff > 0))) AS winner_agreement"
        ),
    )
    export_csv(metrics_df, folder / "errors")
    return predictions


def classify(
    matrix: Matrix,
    models: Mapping[str, Learner],
    folder: Folder,
    report_by: Sequence[str] = (),
) -> DataFrame:
    """Return `prob`, `decision` and `pick` per classifier and input row, and report accuracy."""
    (label,) = {learner.label for learner in models.values()}
    scored_df = train_and_score(matrix, models, folder / "models")
    predictions = unpivot_by_model(scored_df, models, prob="", decision="_decision")
    predictions = predictions.selectExpr("*", "int(prob > 0.5D) AS pick")
    metrics_df = predictions.groupBy("model_name", "split_name", *report_by).agg(
        F.expr("count(1) AS row_count"),
        F.expr(f"avg(int(pick = {label})) AS accuracy"),
        F.expr(
            f"avg(-ln(greatest(IF({label} = 1, prob, 1 - prob), 1e-15))) AS log_loss"
        ),
    )
    export_csv(metrics_df, folder / "accuracy")
    return predictions


def unpivot_by_model(
    scored_df: DataFrame, model_names: Sequence[str], **suffixes: str
) -> DataFrame:
    """Unpivot model outputs into one row per input row and `model_name`.

    Each `column=suffix` argument maps the `<name><suffix>` input columns to `column`.
    """
    fields = ", ".join(
        f"{{0}}{suffix} AS {column}" for column, suffix in suffixes.items()
    )
    structs = ", ".join(
        f"struct('{name}' AS model_name, {fields.format(name)})" for name in model_names
    )
    return scored_df.selectExpr("*", f"inline(array({structs}))")


def build_weights_report(matrix: Matrix, folder: Folder) -> DataFrame:
    """Fit and save linear margin and boosted win models; rank their weights and importances."""
    weights = dict.fromkeys(("elastic_net", "boosted"), [0.0] * len(matrix.names))
    if matrix.scaling.rows:
        linear = learners.elastic_net("home_point_diff")
        boosted = learners.boosted("home_wl")
        ModelSet.fit(matrix, {"elastic_net": linear, "boosted": boosted}).save(folder)
        saved_models = ModelSet.load(folder).models
        weights["elastic_net"] = saved_models["elastic_net"].coefficients.toArray()
        weights["boosted"] = saved_models["boosted"].featureImportances.toArray()
    rows = [
        (model_name, feature, weight)
        for model_name, values in weights.items()
        for feature, weight in zip(matrix.names, values, strict=True)
    ]
    window_sql = "PARTITION BY model_name, weight != 0"
    highlighted_sql = f"""IF(model_name = 'boosted', rank_no <= {TOP_IMPORTANCES},
        rank_no <= {EXTREME_WEIGHTS} OR rank_no > count(1) OVER ({window_sql}) - {EXTREME_WEIGHTS})"""
    rank_sql = f"IF(weight != 0, row_number() OVER ({window_sql} ORDER BY weight DESC, feature), NULL)"
    return (
        create_local_dataframe(
            matrix.spark, rows, "model_name string, feature string, weight double"
        )
        .selectExpr("*", f"{rank_sql} AS rank_no")
        .selectExpr("*", f"coalesce({highlighted_sql}, false) AS highlighted")
    )
