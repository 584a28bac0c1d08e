"""Catalog of named models and their input features, persisted in a store.

The catalog uses the schema that scoring reads, so a saved linear model can be served immediately.
Tree ensembles are registered without weights, and their artifacts are stored alongside the catalog.
"""

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import ArrayType

from courtform.models.linear import LinearModel
from courtform.models.trees import TreeModel
from courtform.operators.frames import create_local_df, union_by_name, without_keys
from courtform.schemas import DOUBLE, LONG, TEXT, build_typed_schema
from courtform.sources.store import Store, Table

Model = LinearModel | TreeModel

MODELS = Table(
    "model_catalog",
    build_typed_schema(
        model_name=TEXT,
        intercept=DOUBLE,
        inputs=ArrayType(
            build_typed_schema(input_name=TEXT, weight=DOUBLE, fill_value=DOUBLE)
        ),
        family=TEXT,
        training_rows=LONG,
        files=TEXT,
    ),
    key=("model_name",),
)

_LINEAR_KIND = "linear"
_ENSEMBLE_CLASSES = {
    cls.__name__: cls for cls in (GBTClassificationModel, RandomForestRegressionModel)
}


def save_model(store: Store, name: str, model: Model) -> None:
    """Save a model and its ordered features, overwriting any model with the same name."""
    if isinstance(model, LinearModel):
        family = _LINEAR_KIND
        intercept = model.intercept
        weights = model.weights
        model_path = None
    else:
        family = type(model.ensemble).__name__
        intercept = None
        weights = [None] * len(model.inputs)
        model_path = store.new_folder(f"models/{name}")
        model.ensemble.save(model_path)
    inputs = list(zip(model.inputs, weights, model.fill_values))
    entry = (name, intercept, inputs, family, model.training_rows, model_path)
    retained_df = store.read(MODELS).filter(col("model_name") != name)
    store.replace(
        MODELS,
        retained_df.unionByName(create_local_df(store.spark, [entry], MODELS.schema)),
    )


def import_models(store: Store, models_df: DataFrame) -> None:
    """Upsert manually weighted linear models by name. These models do not impute nulls."""
    inputs_sql = "transform(inputs, term -> struct(term.input_name, term.weight, NULL AS fill_value))"
    imported_df = models_df.withColumns(
        {"inputs": expr(inputs_sql), "family": lit(_LINEAR_KIND)}
    )
    retained_df = without_keys(store.read(MODELS), models_df.select("model_name"))
    store.replace(MODELS, union_by_name([retained_df, imported_df]))


def get_catalog_entry(store: Store, name: str) -> DataFrame:
    """Return a model's catalog row, or an empty DataFrame if it does not exist."""
    return store.read(MODELS).filter(col("model_name") == name)


def load_model(store: Store, name: str) -> Model:
    """Load the model saved under ``name``."""
    entry = get_catalog_entry(store, name).first()
    if entry is None:
        raise KeyError(f"there is no model called {name}")
    inputs, weights, fill_values = (
        [term[i] for term in entry.inputs] for i in range(3)
    )
    if entry.family == _LINEAR_KIND:
        return LinearModel(
            inputs, weights, fill_values, entry.intercept, entry.training_rows
        )
    ensemble = _ENSEMBLE_CLASSES[entry.family].load(entry.files)
    return TreeModel(inputs, fill_values, ensemble, entry.training_rows)


def load_tree_regressors(store: Store) -> dict[str, TreeModel]:
    """Load the random forest spread models, which need more than their catalog rows to score."""
    forests_df = store.read(MODELS).filter(
        col("family") == RandomForestRegressionModel.__name__
    )
    return {
        name: load_model(store, name)
        for (name,) in forests_df.select("model_name").collect()
    }
