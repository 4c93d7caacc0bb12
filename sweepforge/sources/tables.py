"""Declared schemas of the experiment tables and a reader that applies them.

Every scan uses a declared schema, never inference, so a column whose type
drifts in a new delivery fails loudly instead of silently changing meaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..session import table_path

D = T.DoubleType()
I = T.IntegerType()
L = T.LongType()
S = T.StringType()
B = T.BooleanType()
TS = T.TimestampType()


def _f(name, dtype):
    return T.StructField(name, dtype, True)


# Classification sample features, in table order, and the target.
BANKNOTE_FEATURES = ["variance", "skewness", "curtosis", "entropy"]
BANKNOTE_TARGET = "class"

# Regression sample features, in table order; Heating_Load is the target and
# Cooling_Load a second target that is never a feature.
BUILDING_FEATURES = [
    "Relative_Compactness", "Surface_Area", "Wall_Area", "Roof_Area",
    "Overall_Height", "Orientation", "Glazing_Area", "Glazing_Area_Distribution",
]
BUILDING_TARGET = "Heating_Load"
BUILDING_EXTRA_TARGET = "Cooling_Load"
BUILDING_DATA = BUILDING_FEATURES + [BUILDING_TARGET, BUILDING_EXTRA_TARGET]
BANKNOTE_DATA = BANKNOTE_FEATURES + [BANKNOTE_TARGET]

BANKNOTE_SCANS = T.StructType(
    [_f("scan_id", L)] + [_f(c, D) for c in BANKNOTE_FEATURES]
    + [_f("class", I), _f("captured_at", TS)])

_BUILDING_TYPES = {"Orientation": I, "Glazing_Area_Distribution": I}
BUILDING_SURVEYS = T.StructType(
    [_f("building_id", L)]
    + [_f(c, _BUILDING_TYPES.get(c, D)) for c in BUILDING_FEATURES]
    + [_f("Heating_Load", D), _f("Cooling_Load", D), _f("surveyed_at", TS)])

LAYER = T.StructType([_f("type", S), _f("units", I), _f("activation", S)])
ARCHITECTURE = T.StructType([_f("name", S), _f("layers", T.ArrayType(LAYER, True))])
EXPERIMENTS = T.StructType([
    _f("optimizers", T.ArrayType(S, True)),
    _f("learning_rates", T.ArrayType(D, True)),
    _f("batch_sizes", T.ArrayType(I, True)),
    _f("epochs", I), _f("early_stopping", B), _f("patience", I),
    _f("min_delta", D), _f("min_epochs_before_early_stop", I),
])
EXPERIMENT_CONFIGS = T.StructType([
    _f("config_id", L), _f("problem_name", S), _f("task_type", S),
    _f("input_dimension", I), _f("loss", S),
    _f("preprocessing", T.StructType([_f("enabled", B), _f("scale_features", B)])),
    _f("architectures", T.ArrayType(ARCHITECTURE, True)),
    _f("experiments", EXPERIMENTS),
    _f("submitted_at", TS),
])

HISTORY = T.ArrayType(D, True)
RUN_RECORDS = T.StructType([
    _f("run_id", L), _f("config_id", L), _f("problem_name", S),
    _f("architecture", S), _f("optimizer", S), _f("batch", I),
    _f("learning_rate", D), _f("epochs", I), _f("early_stopping", B),
    _f("patience", I), _f("min_delta", D), _f("min_epochs_before_early_stop", I),
    _f("epochs_ran", I), _f("stopped_early", B), _f("best_epoch", I),
    _f("best_val_loss", D), _f("test_loss", D), _f("test_metric", D),
    _f("train_loss_history", HISTORY), _f("val_loss_history", HISTORY),
    _f("val_metric_history", HISTORY),
    _f("preprocessing_enabled", B), _f("scale_features", B),
    _f("finished_at", TS),
])

EPOCH_LOG = T.StructType([
    _f("run_id", L), _f("config_id", L), _f("problem_name", S),
    _f("architecture", S), _f("optimizer", S), _f("learning_rate", D),
    _f("batch", I), _f("attempt", I), _f("epoch", I),
    _f("train_loss", D), _f("val_loss", D), _f("val_metric", D),
    _f("logged_at", TS),
])

MODEL_WEIGHTS = T.StructType([
    _f("run_id", L), _f("layer", I), _f("i", I), _f("j", I), _f("weight", D)])

PREDICTIONS = T.StructType([
    _f("run_id", L), _f("split", S), _f("sample_id", L), _f("y_true", D),
    _f("y_pred", D), _f("scored_at", TS)])

SCHEMAS = {
    "banknote_scans": BANKNOTE_SCANS,
    "building_surveys": BUILDING_SURVEYS,
    "experiment_configs": EXPERIMENT_CONFIGS,
    "run_records": RUN_RECORDS,
    "epoch_log": EPOCH_LOG,
    "model_weights": MODEL_WEIGHTS,
    "predictions": PREDICTIONS,
    "checkpoint_predictions": PREDICTIONS,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` from folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
